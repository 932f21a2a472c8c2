"""Personal data in texts, by weak supervision over regex, gazetteer and context labelers.

Patterns propose spans. Strict patterns are trusted as they are. For the looser ones,
several labelers vote for or against each span, or abstain. Expectation-maximisation over
the counts of vote patterns of the whole corpus estimates how reliable each labeler is,
and the resulting probabilities train a classifier on the votes, kind and length of a
span, which decides. Texts are only touched by built-in functions; what reaches the Spark
driver is one row for each vote pattern that occurs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sizing import materialize
from .common import read_table

# Words directly before a span that speak for or against personal data.
FOR_CONTEXT = r"(?i)\b(?:phone|tel|telefon|téléphone|teléfono|call|mobile|cell|fax|contact|email|e-mail|mail|write to|reach|ssn|social security|name is|signed|born)\b"
AGAINST_CONTEXT = r"(?i)\b(?:version|isbn|issn|doi|order|price|page|chapter|serial|part|model|figure|table|release|build|total|no\.?)\b"
GIVEN_NAMES = (
    "anna|ben|carlos|claire|david|elena|emma|frank|hans|james|jean|john|jose|julia|karl|laura|louis|lucas|luis|"
    "maria|marie|martin|mary|michael|paul|peter|pierre|robert|sarah|thomas"
)
TOP_DOMAINS = "com|org|net|edu|gov|info|io|de|fr|es|uk|eu"
SECRET_NAMES = (
    "api[ _-]?key|secret[ _-]?key|private[ _-]?key|client[ _-]?secret|secret|"
    "(?:access|auth|bearer|refresh)[ _-]?token|token|password|passwd|passphrase|pwd|passwort|kennwort|contraseña|mot de passe"
)
CONTEXT_CHARS = 40
ACCEPT_FROM = 0.5
BELIEF = 20


@dataclass(frozen=True)
class Pattern:
    """A kind of span; ``guard`` is a text, or ``hint`` a simple pattern, without which no match is possible.

    ``strict`` patterns are reported whenever ``valid_span`` holds; others need the votes.
    Quantifiers are possessive, so no text makes a match slow or deep.
    """

    kind: str
    regex: str
    guard: str
    strict: bool = True
    hint: str = r"[0-9][\x20-]?[0-9]"


LOCAL_PART = r"[A-Za-z0-9._%+-]"
PATTERNS = (
    # A match starts where a run of address characters starts, or right behind the last match.
    Pattern("email", rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    Pattern("card", r"[0-9](?:[\x20-]?+[0-9]){13,}+", ""),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
    Pattern("spelled-email", rf"(?<!{LOCAL_PART}){LOCAL_PART}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++ ?[\[(]dot[\])] ?[A-Za-z]++", "at", False),
    Pattern("local-phone", r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])", "", False),
    Pattern("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", False),
    Pattern("name", rf"(?i:\b(?:mr|mrs|ms|dr|{GIVEN_NAMES})\.?) \p{{Lu}}\p{{Ll}}++", "", False, r"\p{Lu}"),
    # The name of a secret, then its value.
    Pattern(
        "secret",
        rf"(?<![A-Za-z0-9])(?i:{SECRET_NAMES})(?![A-Za-z0-9])[\"']?+\x20?+(?:[:=]|is\b|ist\b)\x20?+[\"']?+[^\s\"',;]{{6,}}+",
        "",
        False,
        "(?i)key|token|secret|pass|pwd|kennwort|contrase",
    ),
    # Keys that start with the mark of the service that gave them out.
    Pattern("key", r"(?<![A-Za-z0-9_-])(?:sk-|sk_|pk_|rk_|ghp_|gho_|xox[abp]-|AKIA|AIza)[A-Za-z0-9_-]{16,}+", "", False, "[ps]k[_-]|rk_|gh[po]_|xox|AKIA|AIza"),
    Pattern("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "", False, "[A-Z]{2}[0-9]{2}"),
)


def _proposals(text: Column, place: int, pattern: Pattern) -> Column:
    """Matches of one pattern with the length and end of the text before each."""
    guard = text.contains(pattern.guard) if pattern.guard else text.rlike(pattern.hint)
    found = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    between = F.split(text, pattern.regex, -1)
    hits = F.zip_with(
        found,
        between,
        lambda match, gap: F.struct(
            F.lit(place).alias("kind"), match.alias("match"), F.char_length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before")
        ),
    )
    kinds = "array<struct<kind:int,match:string,gap:int,before:string>>"
    return F.when(guard, F.filter(hits, lambda x: x["match"].isNotNull())).otherwise(F.array()).cast(kinds)


def valid_span(kind: Column, match: Column) -> Column:
    """Whether a match of a strict pattern holds as an address or number of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    small = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    return (
        F.when(kind == "email", F.lit(True))
        .when(kind == "ip", small)
        .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(F.lit(False))
    )


def valid_iban(match: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1 modulo 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    characters = F.regexp_extract_all(F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4)), F.lit("."), F.lit(0))
    return (
        F.aggregate(
            characters,
            F.lit(0),
            lambda rest, c: F.when(c >= "A", (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97),
        )
        == 1
    )


def labelers() -> dict[str, Column]:
    """Votes over ``kind``, ``match``, ``before`` and ``valid``: 1 for, -1 against, 0 abstains."""
    kind, match, before = F.col("kind"), F.col("match"), F.col("before")
    digits = F.regexp_replace(match, "[^0-9]", "")
    numeric = kind.isin("local-phone", "ssn", "phone", "card", "ip")
    # A given name with a family name may be anyone's; only words about a person nearby make it personal.
    introduced = before.rlike(FOR_CONTEXT)
    value = F.regexp_extract(match, r"[^\s\"':=]+$", 0)
    return {
        "rule": F.when(F.col("valid"), 1).when(kind.isin("email", "ip", "card", "phone"), -1).otherwise(0),
        "gazetteer": F.when((kind == "name") & introduced & match.rlike(rf"(?i)\b(?:{GIVEN_NAMES}) "), 1)
        .when((kind == "spelled-email") & match.rlike(rf"(?i)[.\])] ?(?:{TOP_DOMAINS})$"), 1)
        .when((kind == "email") & match.rlike(rf"(?i)\.(?:{TOP_DOMAINS})$"), 1)
        .otherwise(0),
        "for": F.when(introduced, 1).otherwise(0),
        "alone": F.when((kind == "name") & ~introduced, -1).otherwise(0),
        # Values of secrets mix letters with digits or signs; "the password is required" does not.
        "secrecy": F.when(kind.isin("secret", "key"), F.when(value.rlike(r"[A-Za-z].*[0-9]|[0-9].*[A-Za-z]|[A-Za-z0-9][!#$%&*+/@^_~]"), 1).otherwise(-1))
        .when(kind == "iban", F.when(valid_iban(match), 1).otherwise(-1))
        .otherwise(0),
        "against": F.when(before.rlike(AGAINST_CONTEXT), -1).otherwise(0),
        "shape": F.when(numeric & digits.rlike(r"^(\d)\1+$"), -1)
        .when((kind == "ssn") & digits.rlike("^(?:000|666|9)"), -1)
        .when((kind == "local-phone") & digits.rlike("^[01]"), -1)
        .when((kind == "local-phone") & match.rlike(r"^\("), 1)
        .otherwise(0),
    }


def estimate_reliability(
    patterns: Sequence[tuple[tuple[int, ...], int]], rounds: int = 50
) -> dict[tuple[int, ...], float]:
    """Probability that a span with each vote pattern is personal data.

    ``patterns`` holds each pattern of votes and how often it occurs. Every labeler has, for
    either class, its own rate of each vote; an abstention says nothing.
    Expectation-maximisation starts from the majority vote and alternates between class
    probabilities and those rates. A few imagined votes (``BELIEF``) keep a labeler that
    hardly ever votes from being trusted or reversed on the strength of a few spans.
    """
    posterior = {votes: 1 / (1 + math.exp(-2.0 * sum(votes))) for votes, _ in patterns}
    for _ in range(rounds):
        rates = {}
        for personal in (0, 1):
            share = {v: n * (posterior[v] if personal else 1 - posterior[v]) for v, n in patterns}
            mass = sum(share.values())
            for labeler in range(len(patterns[0][0]) if patterns else 0):
                for vote in (-1, 1):
                    agrees = (vote > 0) == bool(personal)
                    seen = sum(x for v, x in share.items() if v[labeler] == vote)
                    rates[personal, labeler, vote] = (seen + BELIEF * (0.3 if agrees else 0.1)) / (mass + BELIEF)
        prior = math.log((sum(n * posterior[v] for v, n in patterns) + BELIEF) / (sum(n * (1 - posterior[v]) for v, n in patterns) + BELIEF))
        for votes in posterior:
            odds = prior + sum(math.log(rates[1, i, x] / rates[0, i, x]) for i, x in enumerate(votes) if x)
            posterior[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return posterior


def train_classifier(examples: Sequence[tuple[Sequence[str], float, int]], steps: int = 300) -> dict[str, float]:
    """Weights of a logistic classifier on sets of features, soft labels and counts."""
    weights = {name: 0.0 for names, _, _ in examples for name in names}
    total = sum(n for *_, n in examples) or 1
    for _ in range(steps):
        slope = {name: 1e-3 * w for name, w in weights.items()}
        for names, label, n in examples:
            score = 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(weights[x] for x in names)))))
            for name in names:
                slope[name] += n / total * (score - label)
        for name in weights:
            weights[name] -= 2.0 * slope[name]
    return weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data for every row of ``docs``; a null or empty text has none.

    Returns ``id_col``, ``strict`` and ``spans``: arrays of (start, place of the kind in
    ``PATTERNS``, kind, end) in order of start, then kind. Offsets count code points, the
    end is exclusive. ``spans`` also holds the spans the classifier accepts, unless they
    overlap a strict one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.concat(*[_proposals(text, i, p) for i, p in enumerate(PATTERNS)]).alias("hits"),
        )
    )
    names = F.array(*[F.lit(p.kind) for p in PATTERNS])
    order = Window.partitionBy("row", "place").orderBy("number")
    votes = labelers()
    hits = (
        scanned.select("row", F.posexplode("hits").alias("number", "hit"))
        .select("row", "number", F.col("hit.kind").alias("place"), "hit.match", "hit.gap", "hit.before")
        .withColumn("end", F.sum(F.col("gap") + F.char_length("match")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("end") - F.char_length("match"))
        .withColumn("kind", F.get(names, F.col("place")))
        .withColumn("valid", valid_span(F.col("kind"), F.col("match")))
        .withColumn("votes", F.array(*votes.values()))
        .withColumn("width", F.least(F.lit(5), F.floor(F.char_length("match") / 8)).cast("int"))
        .select("row", "start", "place", "kind", "end", "valid", "votes", "width")
    )
    spans = materialize(hits)
    # At most one row for each kind, width and vote pattern, whatever the corpus holds.
    tally = spans.groupBy("kind", "width", "votes").count().orderBy("kind", "width", "votes").collect()
    patterns: dict[tuple[int, ...], int] = {}
    for r in tally:
        patterns[tuple(r.votes)] = patterns.get(tuple(r.votes), 0) + r["count"]
    personal = estimate_reliability(sorted(patterns.items()))

    def described(r) -> list[str]:
        return ["bias", f"kind={r.kind}", f"width={r.width}", *(f"{name}={v}" for name, v in zip(votes, r.votes) if v)]

    weights = train_classifier([(described(r), personal[tuple(r.votes)], r["count"]) for r in tally])
    score = F.lit(weights.get("bias", 0.0))
    for name, weight in weights.items():
        feature, _, value = name.partition("=")
        if feature in ("kind", "width"):
            score += F.when(F.col(feature).cast("string") == value, weight).otherwise(0.0)
        elif feature != "bias":
            score += F.when(F.get("votes", F.lit(list(votes).index(feature))) == int(value), weight).otherwise(0.0)
    strict_kinds = [p.kind for p in PATTERNS if p.strict]
    accepted = ~F.col("kind").isin(strict_kinds) & (F.greatest(*[F.get("votes", F.lit(i)) for i in range(len(votes))]) > 0) & (
        score >= math.log(ACCEPT_FROM / (1 - ACCEPT_FROM))
    )
    # Neighbours in order of start tell whether a strict span overlaps.
    by_start = Window.partitionBy("row").orderBy("start", "place")
    kept = (
        spans.withColumn("accepted", accepted)
        .where("valid or accepted")
        .withColumn("before", F.max(F.when(F.col("valid"), F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("after", F.min(F.when(F.col("valid"), F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing)))
        .where(F.col("valid") | ((F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce("after", F.col("end")) >= F.col("end"))))
    )
    span = F.struct("start", "place", "kind", "end")
    found = kept.groupBy(F.col("row").alias("found_row")).agg(
        F.array_sort(F.collect_list(F.when(F.col("valid"), span))).alias("strict"), F.array_sort(F.collect_list(span)).alias("spans")
    )
    none = F.array().cast(found.schema["spans"].dataType)
    return scanned.join(found, F.col("row") == F.col("found_row"), "left").select(
        F.col("id").alias(id_col), F.coalesce("strict", none).alias("strict"), F.coalesce("spans", none).alias("spans")
    )


def report_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[count(p.kind) for p in PATTERNS if p.strict],
        F.sha2(written("strict").cast("binary"), 256).alias("base_sha256"),
        written("spans").alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )
