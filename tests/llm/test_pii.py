"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from tests.llm.corpora import to_multiset, documents, make_edge_case_rows
from wearline.llm.pii import find_pii, redact_pii
from wearline.llm.queries import personal_data_spans


def reference_luhn_check(digits: str) -> bool:
    return (
        sum(
            int(c)
            for i, digit in enumerate(digits[::-1])
            for c in str(int(digit) * (1 + i % 2))
        )
        % 10
        == 0
    )


REFERENCE_RECOGNIZERS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and reference_luhn_check(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text, digits: 10 <= len(digits) <= 15,
    ),
}


def reference_report(doc_id, text) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub(r"[^0-9]", "", match[0]))
    ]
    serialized = ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    )
    counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RECOGNIZERS)
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()


def evaluate(spark, column_fn, texts) -> list:
    rows = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", column_fn(col("text")))
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row.doc_id)]


def test_base_pii_types_match_reference_regexes(spark, tmp_path, sample_docs):
    fragments = [
        *"@@..  -+(_é😀a1",
        "x@y.z",
        "256",
        "0255",
        "10.0.0",
        "4111 1111",
        "-1111-1111",
        "+49 30 ",
        "123456",
        "0" * 14,
    ]
    rng = random.Random(8)
    rows = (
        sample_docs
        + make_edge_case_rows()
        + [(i, "".join(rng.choices(fragments, k=i % 25))) for i in range(5000)]
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = personal_data_spans(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        reference_report(*row) for row in rows
    )
    for row in actual:
        base_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in REFERENCE_RECOGNIZERS
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_redaction_depends_on_checksums_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "pay DE88370400440532013000 now": "pay DE88370400440532013000 now",
        "4111-1111-1111-1111 or 4111-1111-1111-1112": "[CARD] or 4111-1111-1111-1112",
        "call (555) 010-4477": "call [LOCAL_PHONE]",
        "item 555-010-4477": "item 555-010-4477",
        "routing 123456780, not 123456789": "routing [ROUTING_NUMBER], not 123456789",
        "it is 219-09-9999": "it is [SSN]",
        "order 219-09-9999": "order 219-09-9999",
        "version 1.2.3.4": "version [IP]",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
        "commit 0123456789abcdef0123456789abcdef": "commit 0123456789abcdef0123456789abcdef",
        "from 2001:db8::8a2e:370 at 10:30:15": "from [IPV6] at 10:30:15",
        "😀 root@192.0.2.1!": "😀 [EMAIL]!",
        "": "",
        None: None,
    }
    assert evaluate(spark, redact_pii, cases) == list(cases.values())


def test_context_adjusts_confidence_score(spark):
    actual = evaluate(
        spark, find_pii, ["é 192.0.2.1", "server 192.0.2.1", "192.0.2.1 release"]
    )
    assert [tuple(span) for (span,) in actual] == [
        ("ip", 2, 11, 0.7),
        ("ip", 7, 16, 1.0),
        ("ip", 0, 9, 0.5),
    ]


def test_long_repetitive_input_takes_linear_time(spark):
    texts = [
        fragment * 200_000 + " @ .1 ; a@b.c"
        for fragment in ("a", "1", "1 ", "a.", "+1", "f:", "AB12")
    ]
    assert [
        [span.kind for span in spans] for spans in evaluate(spark, find_pii, texts)
    ] == [["email"]] * len(texts)


def test_empty_table(spark):
    assert evaluate(spark, find_pii, []) == []
