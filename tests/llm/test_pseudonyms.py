"""Pseudonymization tests. All PII and secrets in this module are synthetic."""

import re
from datetime import date

from pyspark.sql.functions import expr, lit

from parcelake.llm import queries
from parcelake.llm.pseudonyms import feistel_permute, pseudonymize
from tests.llm.corpus import DOCUMENTS, EDGE_CASE_TEXTS, make_df, table_rows

VALUES = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202-555-0143"),
    ("phone", "+44 20 7946 0958"),
    ("ssn", "667-45-6789"),
    ("ip", "203.0.113.42"),
    ("date", "2024-02-29"),
    ("date", "29.02.2024"),
    ("date", "12/31/2099"),
    ("email", "Renée.Roe7@mail.example.org"),
    ("secret", "0123456789abcdef" * 2),
]
LOOKALIKES = "4111111111111112 666-45-6789 256.1.1.1 1.2.3.4.5 2023-02-29 1899-12-31 v4.0 x203.0.113.42"


def shape(text):
    return re.sub("[a-zà-þ]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def run_pseudonymize(spark, texts, secret="one", reverse=False):
    documents = make_df(spark, DOCUMENTS, enumerate(texts), ["replaced", "_computed"])
    return sorted(pseudonymize(documents, secret, reverse).collect())


def test_pseudonyms_are_format_preserving_consistent_and_reversible(spark):
    texts = [value for _, value in VALUES]
    texts += [
        "(" + ", \n".join(texts) + ").",
        *EDGE_CASE_TEXTS,
        LOOKALIKES,
        "7" * 50_000,
    ]
    rows = run_pseudonymize(spark, texts)
    outputs = [row.text for row in rows]
    for row, (pii_type, value) in zip(rows, VALUES):
        assert (
            row.replaced == [pii_type]
            and row.text != value
            and shape(row.text) == shape(value)
        )
    assert outputs[0] == extract_digits(outputs[1]) and extract_digits(
        outputs[3]
    ) == "1" + extract_digits(outputs[4])
    assert date.fromisoformat(outputs[8]).strftime("%d.%m.%Y") == outputs[9]
    assert outputs[len(VALUES)] == "(" + ", \n".join(outputs[: len(VALUES)]) + ")."
    for row, text in list(zip(rows, texts))[len(VALUES) + 1 :]:
        assert (row.text, row.replaced) == (text, [])
    assert [row.text for row in run_pseudonymize(spark, outputs, reverse=True)] == texts
    assert all(
        row.text not in outputs
        for row in run_pseudonymize(spark, texts[: len(VALUES)], "two")
    )


def test_feistel_network_permutes_entire_domain(spark):
    numerals = expr(
        "transform(array((id div 30, 7), (id div 3 % 10, 10), (id % 3, 3)),"
        " x -> named_struct('digit', int(x.col1), 'radix', x.col2))"
    )
    pairs = (
        spark.range(210)
        .select(numerals["digit"], feistel_permute(numerals, lit("key")))
        .collect()
    )
    assert sorted(after for _, after in pairs) == sorted(before for before, _ in pairs)
    assert sum(before == after for before, after in pairs) < 6


def test_corpus_pii_is_replaced_and_clean_texts_are_unchanged(spark, small_dir):
    originals = dict(table_rows(small_dir, "documents", "doc_id", "text"))
    pii_pattern = r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    rows = queries.pseudonymized_documents(spark, small_dir).collect()
    assert len(rows) == len(originals) and any(row.n_replaced for row in rows)
    for row in rows:
        assert not any(
            value in row.text
            for value in re.findall(pii_pattern, originals[row.doc_id])
        )
        assert re.search(r"\d", row.text) or row.text == originals[row.doc_id]
