"""Test BPE against tiktoken and the token-counting automaton against greedy WordPiece matching."""

import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import lit

from kerbtime.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, Codec, serialise_model
from kerbtime.llm.queries import VOCABULARY
from kerbtime.llm.token_counts import PieceAutomaton, count_tokens
from kerbtime.llm.vocabulary import read_ranks
from tests.llm.samples import to_multiset, documents, make_edge_case_rows, split_words


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def count_greedy_wordpieces(word, initial_pieces, continuation_pieces):
    count, candidates = 0, initial_pieces
    while word:
        match_ends = [
            end for end in range(min(len(word), 140) + 1) if word[:end] in candidates
        ]
        if not match_ends:
            return 0
        count, word, candidates = count + 1, word[match_ends[-1] :], continuation_pieces
    return count


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_on_random_text(vocabulary):
    ranks = read_ranks(vocabulary)
    rng = random.Random(0)
    fragments = [
        *"   \n\t\r\x1c\x85\u00a0\u2003▁\x00aZé漢😀07½.!-",
        "'s",
        "'ll",
        "'",
        "the",
        "aaa",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    codec = Codec(serialise_model(ranks))
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]
    assert codec.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_pre_token_boundaries_match_tiktoken_across_unicode():
    # "a", "1" and "!" merge with any following byte unless a pre-token boundary separates them.
    pieces = [
        prefix + bytes([byte])
        for prefix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    probes = [
        "a{0}1{0}!{0}".format(chr(n)) for n in (*range(0xD800), *range(0xE000, 0x40000))
    ]
    texts = [
        "".join(probes[start : start + 256]) for start in range(0, len(probes), 256)
    ]
    ids = Codec(serialise_model(ranks)).encode(pa.array(texts))
    encode = make_tiktoken_encoder(ranks)
    mismatches = [
        text[1]
        for text, actual in zip(texts, ids.to_pylist())
        if actual != encode(text)
    ]
    assert mismatches == []


def test_token_unreachable_by_merges_still_matches_whole_pre_token():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    codec = Codec(serialise_model(ranks))
    assert codec.encode(pa.array(["abc", "abcd"])).to_pylist() == [[300], list(b"abcd")]
    id_lists = pa.array([[300], None, [299], [-1], [999], [None]], pa.list_(pa.int32()))
    assert codec.decode(id_lists).to_pylist() == [b"abc", b"", None, None, None, None]
    with pytest.raises(ValueError, match="every byte"):
        serialise_model({b"a": 0})


def test_bpe_columns_round_trip_edge_case_rows(spark):
    ranks = read_ranks(VOCABULARY)
    bpe = ByteBpe(spark, ranks)
    encode = make_tiktoken_encoder(ranks)
    columns = "text", bpe.encode("text"), bpe.decode(bpe.encode("text"))
    rows = (
        documents(spark, [*make_edge_case_rows(), (1, "ab" * 5000)])
        .select(*columns)
        .collect()
    )
    assert len(rows) == len(make_edge_case_rows()) + 1
    for text, ids, decoded in rows:
        assert ids == encode(text or "") and decoded == (text or "").encode()
    assert documents(spark, []).select(*columns).collect() == []


def test_failure_link_counts_match_greedy_reference():
    rng = random.Random(0)

    def generate_strings(count, max_length):
        return {
            bytes(rng.choices(b"abc", k=rng.randint(1, max_length)))
            for _ in range(count)
        }

    for trial in range(200):
        initial_pieces = generate_strings(12, 5) | ({b""} if trial % 2 else set())
        continuation_pieces = generate_strings(25, 5)
        automaton = PieceAutomaton(initial_pieces, continuation_pieces)
        for word in generate_strings(50, 12):
            assert automaton.length(word) == count_greedy_wordpieces(
                word, initial_pieces, continuation_pieces
            )


def test_unsegmentable_word_counts_as_one_unknown_token(spark):
    automaton = PieceAutomaton.marking_continuations(
        b"a abcdx ##b ##c ##cdy ##dz".split()
    )
    counts_df = count_tokens(documents(spark, [(1, "abcdz abcz abcdx")]), automaton)
    assert counts_df.collect() == [(1, 3, 4 + 1 + 1, 1)]
    assert count_tokens(documents(spark, []), automaton).collect() == []


def test_token_counts_match_reference_on_edge_case_rows(spark):
    pieces = read_ranks(VOCABULARY)
    initial_pieces = {piece[1:] for piece in pieces if piece.startswith(b" ")}
    rows = [*make_edge_case_rows(), (1, "ab" * 2000)]

    def make_expected_row(doc_id, text):
        lengths = [
            count_greedy_wordpieces(word.encode(), initial_pieces, pieces)
            for word in split_words(text)
        ]
        return doc_id, len(lengths), sum(lengths), 0

    automaton = PieceAutomaton.marking_starts(pieces)
    assert to_multiset(count_tokens(documents(spark, rows), automaton)) == to_multiset(
        make_expected_row(*row) for row in rows
    )
    # Deliberately corrupted: a lone continuation byte is invalid UTF-8.
    invalid_utf8_df = documents(spark, [(1, "")]).withColumn(
        "text", lit(b"a \x80").cast("string")
    )
    assert count_tokens(invalid_utf8_df, automaton).collect() == [
        make_expected_row(1, "a \ufffd")
    ]
