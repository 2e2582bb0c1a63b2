import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from skipwise.llm import sentencepiece_codec as codec
from skipwise.llm.queries import piece_model

ODD_TEXTS = ["", " ", "  ", " a", "a ", "  a  b\n\n c\t\td  ", "▁x ▁", "日本語 текст 🎉\x00z", "\n", "<s> </s> <0x0A>",
             "ﬁ ① Ａ  ㌔  x", "é ça　 b", "the " * 9000]


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc", "nfkc_cf", "identity"])
def test_normalised_text_equals_the_library(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    characters = codec.CharacterMap(spec.precompiled_charsmap)
    for text in ODD_TEXTS:
        made, source = codec.normalise(text.encode(), spec, characters)
        assert made.decode() == library.normalize(text)
        assert len(source) == len(made) + 1 and source == sorted(source) and source[-1] <= len(text.encode())


def test_replaced_characters_map_to_their_source():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    spec.add_dummy_prefix = spec.escape_whitespaces = False
    made, source = codec.normalise("aﬁb".encode(), spec, codec.CharacterMap(spec.precompiled_charsmap))
    assert (made, source) == (b"afib", [0, 1, 1, 4, 5])


def test_ids_spans_and_decoding(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    texts = [*ODD_TEXTS, None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, IDS int")
    coded = codec.decode_pieces(codec.encode_pieces(docs, piece_model()), piece_model())
    rows = coded.orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        want = library.encode(text or "", add_eos=True)
        data = (text or "").encode()
        assert row["ids"] == want and row["decoded"] == library.decode(want)
        assert b"".join(data[a:b] for a, b in zip(row["begins"], row["ends"], strict=True)) == data
        if "▁" not in data.decode():
            for i, a, b in zip(row["ids"][1:-1], row["begins"][1:], row["ends"][1:], strict=False):
                if not library.is_byte(i):
                    assert library.id_to_piece(i) == data[a:b].decode().replace(" ", "▁")
    assert codec.encode_pieces(docs.limit(0), piece_model()).count() == 0


def test_only_ids_are_sent_to_be_decoded(spark):
    docs = spark.createDataFrame([(1, [5, 6], "x" * 100), (2, None, "y")], "doc_id long, ids array<int>, other string")
    coded = codec.decode_pieces(docs, piece_model())
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    assert [r.decoded for r in coded.orderBy("doc_id").collect()] == [library.decode([5, 6]), ""]
    assert "MapInArrow" not in coded._jdf.queryExecution().toString()
