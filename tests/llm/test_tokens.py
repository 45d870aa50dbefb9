import pyarrow as pa
import pytest

from transit_spark.llm.tokens import BatchEncoder, tokenizer_path

ODD_TEXTS = [
    None, "", " ", "<|endoftext|>", "a<|endoftext|>b", "<|ENDOFTEXT|> x", "Don't we're I'LL 'S", "ÀÉ İ ΑΣ ς ß ﬁ",
    "été é", "123 4a5 ٣", "x y z", "a\x1cb \x85", "...!!'t", "re. re.. (re) 'tis", "日本語 テキスト",
    "a\u0000b", "😀😀 ok", "_x_ x_ _", "ªº µ × ÷ x×y", "x" * 5000, "The,THE.",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_librarys(name):
    encoder = BatchEncoder(tokenizer_path(name))
    for texts in ([t] for t in ODD_TEXTS), [ODD_TEXTS]:
        for some in texts:
            ids, starts = encoder.encode(pa.array(some, pa.string()), end_id=7)
            got = [ids[a:b].tolist() for a, b in zip(starts, starts[1:], strict=False)]
            assert got == [[*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in some]
