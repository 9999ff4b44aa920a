import hashlib
import os
import random

from tokenizers import Tokenizer

from hearth.llm.bpe_codec import Codec, token_digests
from hearth.llm.pretokens import vocabulary_text
from hearth.llm.token_counts import count_tokens
from tests.llm.rows import documents, odd_documents, sentence

TEXTS = ["", "it's  \n\n ok\r\n", "'ll 's 'x", "a<|endoftext|> b<|endoftext|>", "a" * 5000, " " * 3000 + "x",
         "\x1c\x1d a\x85b  c", "漢字かな 𠀀 ՘x", "1234 ½ ²", "é" * 2000, "the" * 4000]


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_codec_agrees_with_the_library_on_any_text():
    codec, tokenizer, rng = Codec(vocabulary_text()), library(), random.Random(1)
    texts = TEXTS + ["".join(rng.choice("etaoinshr THE'\n.0é ") for _ in range(rng.randint(1, 60)))
                     for _ in range(500)]
    for text, encoded in zip(texts, codec.encode_all(texts)):
        ids = [i for some, _ in encoded for i in some]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert "".join(codec.decode([ids])) == tokenizer.decode(ids, skip_special_tokens=False)


def test_streamed_ids_are_stable_beyond_the_lookahead():
    codec, rng = Codec(vocabulary_text()), random.Random(2)
    for alphabet in ("thaneriod", "ab", "THEtheING"):
        for _ in range(10):
            part = "".join(rng.choice(alphabet) for _ in range(3000)).encode()
            streamed = [i for some in codec.stream(part, codec.lookahead + 150) for i in some]
            assert streamed == codec.merge([part])[0]


def test_counts_and_digests_of_documents(spark):
    vocabulary, tokenizer, rng = vocabulary_text(), library(), random.Random(3)
    rows = list(enumerate(TEXTS + [sentence(rng, 200) for _ in range(30)] + [None]))
    docs = documents(spark, rows).repartition(3)
    counts = {r.doc_id: r for r in count_tokens(docs, vocabulary, block_chars=6000).collect()}
    digests = {r.doc_id: r for r in token_digests(docs, vocabulary).collect()}
    assert len(counts) == len(digests) == len(rows)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (counts[i].n_bytes, counts[i].n_tokens) == (len((text or "").encode()), len(ids))
        assert digests[i].ids_sha256 == sha(",".join(map(str, ids)))
        assert digests[i].decoded_sha256 == sha(tokenizer.decode(ids, skip_special_tokens=False))


def test_odd_and_empty_tables(spark):
    docs, rows = odd_documents(spark)
    for job in (count_tokens, token_digests):
        found = job(docs, vocabulary_text())
        assert sorted(map(str, (r.doc_id for r in found.collect()))) == sorted(str(i) for i, _ in rows)
        assert job(docs.limit(0), vocabulary_text()).count() == 0
