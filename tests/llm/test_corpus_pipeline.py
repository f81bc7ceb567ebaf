import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_the_rest(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).cache()
        assert docs.columns == columns and docs.count() > before / 4
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    rows = packed.groupBy("sequence_id").sum("length").collect()
    assert 0 < max(r["sum(length)"] for r in rows) <= 2048
    total = sum(r["sum(length)"] for r in rows)
    assert len(rows) <= -(-total // 2048) + 1


def test_last_stage_gives_the_token_ids_of_every_document(spark, docs_of):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {1: "One short text.", 2: "word and more " * 1500, 3: None, 4: "Another one, with ten or so words in it."}
    found = {}
    for row in corpus_pipeline.sequence_packing(spark, docs_of(texts.items()), "").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length <= 2048 and sum(p.length for p in row.pieces) == row.length
        found |= {(p.doc_id, p.start): ids[p.offset : p.offset + p.length] for p in row.pieces}
    for doc_id, text in texts.items():
        own = [i for (doc, _), ids in sorted(found.items()) if doc == doc_id for i in ids]
        assert own == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
