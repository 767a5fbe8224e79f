import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from parcelake.llm import queries
from parcelake.llm.packing import assemble_sequences
from parcelake.llm.tokenizing import ID_TYPE
from tests.llm.corpus import DOCUMENTS, PAGES, mutate_text, make_df, random_text

TABLES = {
    "documents": DOCUMENTS,
    "pages": PAGES,
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def write_tables(data_dir, **rows_by_name):
    for name, schema in TABLES.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_name.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = {i: random_text(i, 200) for i in range(40)}
    # Synthetic corrupted texts.
    corrupted = {i: random_text(i, 200).replace(" ", "%%% ") for i in range(40, 52)}
    texts |= corrupted | {
        60: texts[1],
        61: f"{random_text(61, 90)}\n{mutate_text(texts[2], 0, 1)}",
        62: texts[3].replace(" ", "\t"),
        63: f"{random_text(63, 60)} {random_text('item', 12)} {random_text(64, 60)}",
        64: None,
        65: "",
        66: random_text(66, 20_000),
        None: random_text("no id", 80),
    }
    labels = [(i, int(i not in corrupted)) for i in [*range(50), 64, 65]]
    data_dir = write_tables(
        tmp_path, labels=labels, benchmark=[(1, random_text("item", 30))]
    )
    schema = DOCUMENTS.append(pa.field("n_chars", pa.int64()))
    rows = [(doc_id, text, -1) for doc_id, text in [*texts.items(), (5, texts[5])]]
    docs = source = make_df(
        spark, schema, rows, ["score", "n_removed", "kept", "others", "a.b"]
    )

    expected_ids = [row[0] for row in rows]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [corrupted, {60}, {62}, {63}]
    ):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        expected_ids = [doc_id for doc_id in expected_ids if doc_id not in removed_ids]
        assert docs.dtypes == source.dtypes
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            expected_ids, key=str
        )
    deduplicated_doc = docs.filter("doc_id = 61").first()
    assert deduplicated_doc[1:] == (
        random_text(61, 90),
        len(random_text(61, 90)),
        *["extra"] * 5,
    )
    pieces = corpus_pipeline.pack_documents(spark, docs, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == set(expected_ids)


def test_pipeline_output_alone_assembles_sequences_of_deduplicated_texts(
    spark, tmp_path, monkeypatch
):
    stages = [
        stage
        for stage in corpus_pipeline.STAGES
        if stage[0] in ("line_dedup", "packing")
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    unique_texts = [random_text(0, 40), random_text(1, 50), random_text(2, 1500)]
    documents = enumerate(
        [unique_texts[0], f"{unique_texts[0]}\n{unique_texts[1]}", unique_texts[2]]
    )
    packed = corpus_pipeline.run(spark, write_tables(tmp_path, documents=documents))

    assembled = assemble_sequences(packed, queries.SEQUENCE_LENGTH, pad_id=0).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist() for row in assembled
    }
    tokens = [[] for _ in unique_texts]
    for piece in packed.orderBy("start").collect():
        tokens[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        unique_texts, add_special_tokens=False
    )
    assert tokens == [
        [*encoding.ids, queries.END_OF_DOCUMENT_ID] for encoding in encodings
    ]


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.url_verdicts,
        queries.pseudonymized_documents,
        queries.quality_verdicts,
        queries.archived_pages,
        queries.language_model_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []
