import os

import pyarrow as pa

from addrsync.llm.piece_codec import PieceCodec, encode_pieces, load_codec
from addrsync.llm.token_counts import PrefixCounts, token_counts

TRICKY = ["It's we'RE", "rrrrara llllas", "<|endoftext|>a b<|startoftext|>", "Σας İ ＡＢ", "12 345\x1c6", "  a▁ b  ", "é é", ""]


def test_counts_equal_the_library(spark, odd_docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)

    def count(text):
        return len(library.encode(text or "", add_special_tokens=False).ids)

    counts = PrefixCounts(path)
    assert [counts.count(t) for t in TRICKY] == [count(t) for t in TRICKY]
    texts = sorted((str(r.doc_id), count(r.text), len((r.text or "").encode())) for r in odd_docs.collect())
    rows = token_counts(odd_docs, path, 50).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_bytes) for r in rows) == texts


def test_every_prefix_has_its_own_count(tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library, counts = Tokenizer.from_file(path), PrefixCounts(path)
    word = "internationalizations"
    every = [len(library.encode(word[:n], add_special_tokens=False).ids) for n in range(1, len(word) + 1)]
    assert counts.word_counts(word, every=True) == every
    text = "some words before " + word
    assert len(library.encode(text[: counts.cut(text, 4)], add_special_tokens=False).ids) <= 4


def test_a_long_text_without_spaces_is_cut_in_one_pass(tokenizers):
    counts = PrefixCounts(os.path.join(tokenizers, "word_bpe_49k.json"))
    pieces = ["It's'we'REally!!'re,x", "漢字かな交じり文。テスト12", "naïveΣας-Ünïcödé½🎉🎉🎉🎉", "e\u0301te\u0301s", "!!<|endoftext|>a", "İstanbul", "각각각"]
    for piece in pieces:
        assert list(counts.prefix_counts(piece)) == [counts.fresh(piece[:n]) for n in range(len(piece) + 1)]
    text = "漢字かな交じり文" * 12_000
    kept = counts.cut(text, 1000)
    assert counts.fresh(text[:kept]) <= 1000 < counts.fresh(text[: kept + 1]) and len(counts) == 1


def test_no_rows(no_docs, tokenizers):
    assert token_counts(no_docs, os.path.join(tokenizers, "word_bpe_49k.json"), 5).count() == 0
    assert encode_pieces(no_docs, os.path.join(tokenizers, "piece_bpe_32k.model")).count() == 0


def test_pieces_equal_the_library_and_point_to_their_bytes(odd_docs, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    codec = PieceCodec(path)
    for text in TRICKY:
        assert codec.encode(text) == codec.library.encode(text)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in encode_pieces(odd_docs, path).collect():
        data = texts[r.doc_id].encode()
        assert r.ids == [*codec.library.encode(texts[r.doc_id]), codec.library.eos_id()]
        assert r.decoded == codec.library.decode(r.ids)
        assert b"".join(data[a:b] for a, b in zip(r.starts, r.ends, strict=True)) == data


def test_spans_follow_a_compiled_character_map(tokenizers, tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec)
    path = tmp_path / "mapped.model"
    path.write_bytes(model.SerializeToString())
    codec = PieceCodec(str(path))
    text = "  Ｆｕｌｌ  width　ﬁne "
    ids = codec.encode(text)
    starts, ends = codec.spans(text, ids)
    pieces = [codec.library.id_to_piece(i) for i in ids]
    own = [text.encode()[a:b].decode() for a, b in zip(starts, ends, strict=True)]
    assert "".join(pieces).replace("▁", " ").strip() == "Full width fine"
    assert "".join(own).split() == ["Ｆｕｌｌ", "width", "ﬁne"]


def test_workers_keep_no_segments_after_their_task(spark, odd_docs, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")

    def kept(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(load_codec(path))]})

    assert encode_pieces(odd_docs.repartition(8), path).collect()
    assert not any(r.n for r in spark.range(0, 64, 1, 16).mapInArrow(kept, "n long").collect())
