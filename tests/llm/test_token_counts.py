import pytest
from test_tokens import ODD_TEXTS

from transit_spark.llm import token_counts
from transit_spark.llm.tokens import encoder, tokenizer_path


def test_counts_of_all_beginnings_are_exact(spark):
    path = tokenizer_path("word_bpe_49k.json")
    encode = encoder(path)
    texts = [*ODD_TEXTS, "Some words, and\n\n more  words! ", "w " * 30000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    for r in token_counts.count_prefixes(docs, path).collect():
        text = texts[r.doc_id] or ""
        assert r.n_bytes == len(text.encode())
        assert r.n_tokens == len(encode.tokenizer.encode(text, add_special_tokens=False).ids)
        for size in range(0, min(r.n_bytes, 60) + 1):
            try:
                part = text.encode()[:size].decode()
            except UnicodeDecodeError:
                continue
            wanted = len(encode.tokenizer.encode(part, add_special_tokens=False).ids)
            assert token_counts.tokens_of_beginning(encode, text, r.ends, r.tokens, size) == wanted


def test_budget(spark):
    path = tokenizer_path("word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "the cat  sat on"), (2, None)], "doc_id long, text string")
    table = token_counts.count_prefixes(docs, path)
    got = table.orderBy("doc_id").select(*[token_counts.bytes_within(n).alias(f"b{n}") for n in (0, 1, 3, 9)]).collect()
    assert [tuple(r) for r in got] == [(0, 3, 12, 15), (0, 0, 0, 0)]
    assert token_counts.count_prefixes(docs.where("false"), path).count() == 0


def test_other_tokenizers_are_refused(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    with pytest.raises(Exception, match="does not treat words alone"):
        token_counts.count_prefixes(docs, tokenizer_path("byte_bpe_50k.json")).collect()
