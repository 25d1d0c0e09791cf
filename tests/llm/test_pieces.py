import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
import sentencepiece

from starfold.llm import batches, pieces, queries
from starfold.llm.piece_model import DEFAULT_MODEL_FILE, load_model
from tests.llm.corpus import make_dataframe, edge_case_rows, read_rows, collect_results
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def library():
    path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


def test_encode_and_decode_match_sentencepiece_on_edge_cases(
    spark, configure, library, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    monkeypatch.setattr(batches, "SLICE_SIZE", 500)
    monkeypatch.setattr(pieces, "REMEMBERED_CHARACTERS", 2000)
    rng = random.Random(0)
    fragments = [
        *"   aeinst.\n\t\x00é▁梦😀\ufffd\U0010ffff",
        " " * 17,
        "<s>",
        "<0x41>",
        "<unk>",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    rows = [
        *enumerate([*texts, "a" * 100_000, " " * 5000]),
        *edge_case_rows("Hello,  world"),
    ]
    encoded_df = pieces.encode_texts(
        make_dataframe(spark, rows), load_model(), verify=False, with_decoded=True
    )
    expected = [
        (doc_id, ids := library.encode(text or ""), library.decode(ids))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_results(encoded_df, "doc_id", "token_ids", "decoded"), expected
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(1)
    id_pool = [0, *range(3, 500)]
    sequences = [[1, *rng.choices(id_pool, k=rng.randrange(9)), 2] for _ in range(900)]
    rows = [(ids,) for ids in [*sequences, [], None, [None]]]
    decoded_df = pieces.decode_ids(
        spark.createDataFrame(rows, "token_ids array<int>"), load_model()
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        *map(library.decode, sequences),
        "",
        "",
        "",
    ]


def test_bpe_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert pieces.apply_bpe_merges("abc", {"ab": 2.0, "bc": 1.0}) == ["a", "bc"]
    assert pieces.apply_bpe_merges("aaa", {"aa": 1.0}) == ["aa", "a"]
    assert pieces.apply_bpe_merges("abc", {"ab": 2.0, "bc": 1.0, "abc": 3.0}) == ["abc"]


def test_mismatch_with_sentencepiece_fails_job(spark):
    model = load_model()
    del model.costs[" the"]
    with pytest.raises(Exception, match="differs from the result of the sentencepiece"):
        pieces.encode_texts(
            make_dataframe(spark, [(1, "over the moon")]), model
        ).collect()


def test_rejects_model_that_normalizes_input(tmp_path):
    # Append a synthetic normalizer section that enables extra whitespace removal.
    (tmp_path / "model").write_bytes(load_model().serialized + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="keep repeated spaces"):
        load_model(str(tmp_path / "model"))


def test_digests_match_sentencepiece_on_sample_documents(spark, sample_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text)
        digest_inputs = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in digest_inputs),
        )

    expected = [build_expected_row(*row) for row in read_rows(sample_dir)]
    assert_same_rows(queries.piece_round_trip(spark, sample_dir), expected)
