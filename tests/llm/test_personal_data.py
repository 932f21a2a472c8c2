"""All addresses and numbers here are made up for the tests."""

import re

from visitstar.llm import personal_data

from .samples import documents

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text):
    found = []
    for place, (kind, pattern) in enumerate((("email", EMAIL), ("ip", IP), ("card", CARD), ("phone", PHONE))):
        for m in pattern.finditer(text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                found.append((m.start(), place, kind, m.end()))
    return sorted(found)


TEXTS = [
    "a.b@c.de_x@y.org é @ a@b x@-.c 漢 me@x.y.z.",
    "1.2.3.4.5.6.7.8 999.1.1.1 0255.1.01.1 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 and 41111111111111110000000",
    "+1 (743) 555-3824 +49 30 +123456789012345678 ++1 555 555 5555",
    "call (212) 555-0187 or write to ann [at] example [dot] com, version 123-45-6789",
    "1 " * 5000 + "+" * 3000 + "a" * 30000 + "@",
    None,
    "",
    "🙂 x@y.zz 🙂 8.8.8.8",
    "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1",
]


def compare(docs):
    rows = {r.doc_id: r.text for r in docs.collect()}
    got = personal_data.find_personal_data(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [tuple(s) for s in r.strict] == expected(rows[r.doc_id]), r
        assert set(r.strict) <= set(r.spans)
    return {r.doc_id: r for r in got}


def test_strict_spans_match_brute_force(spark, data_root):
    found = compare(documents(spark, TEXTS))
    assert [s.kind for s in found[4].spans] == ["local-phone", "spelled-email"]
    compare(spark.read.parquet(f"{data_root}/odd/documents.parquet").where("doc_id is not null"))
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0


# Made up for the test; the account number is the usual example of a valid one.
SECRETS = {
    'config: api_key = "q8Zr41mPx07LkT" end': ["secret"],
    "the password is hunter2!x for now": ["secret"],
    "access token: 9f8e7d6c5b4a39281706 here": ["secret"],
    "use sk_test_4f9a8b7c6d5e4f3a2b1c please": ["key"],
    "pay to DE89 3704 0044 0532 0130 00 today": ["iban"],
    "pay to DE88 3704 0044 0532 0130 00 today": [],
    "The password is required, and the secret is hidden.": [],
    "my name is Thomas Weber": ["name"],
    "Thomas Jefferson wrote it; the James Webb telescope saw it.": [],
}


def test_secrets_and_accounts_are_found_and_historical_names_are_not(spark):
    for copies in (1, 40):
        # A corpus with many addresses must not change what is made of the rest.
        texts = [*SECRETS, *["write to a.b@example.org"] * copies * 10]
        found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
        for i, want in enumerate(SECRETS.values()):
            assert [s.kind for s in found[i].spans] == want, texts[i]


def test_reliability_follows_agreement():
    # Two labelers that agree outweigh a third that contradicts them.
    patterns = [((1, 1, -1), 60), ((-1, -1, 1), 40), ((1, 1, 1), 40), ((-1, -1, -1), 60)]
    found = personal_data.estimate_reliability(patterns)
    assert found[1, 1, -1] > 0.9 > 0.1 > found[-1, -1, 1]
