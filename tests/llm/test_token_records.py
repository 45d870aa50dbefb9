from zlib import crc32

import numpy as np
import pytest
from test_tokens import ODD_TEXTS

from transit_spark.llm import token_records
from transit_spark.llm.tokens import encoder, tokenizer_path


def test_files_give_back_what_was_written(spark, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    texts = [*ODD_TEXTS, *[f"text number {i} " * i for i in range(200)]]
    rows = [((i * 37) % 200 - 20, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    files = token_records.write_records(docs, scratch, path)
    tokenizer = encoder(path).tokenizer
    at, wanted = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, (r[1] or "").encode())):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        wanted.append((doc_id, at, len(ids), crc32(np.array(ids, dtype="<u4").tobytes()), ids))
        at += len(ids)
    for seed in (None, 3):
        got = token_records.read_records(spark, files, with_ids=True, seed=seed).collect()
        assert sorted(map(tuple, got)) == sorted(wanted)


def test_damage_is_found():
    assert token_records.unframed(memoryview(token_records.framed(3, np.array([70000], dtype="<u4"))))[1].tolist() == [70000]
    record = bytearray(token_records.framed(-5, np.arange(9, dtype="<u2")))
    doc_id, ids = token_records.unframed(memoryview(record))
    assert doc_id == -5 and ids.tolist() == list(range(9))
    for i in range(len(record)):
        record[i] ^= 4
        with pytest.raises(token_records.DamagedRecord):
            token_records.unframed(memoryview(record))
        record[i] ^= 4


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = token_records.write_records(docs, scratch, tokenizer_path("word_bpe_49k.json"))
    assert token_records.read_records(spark, files).count() == 0
