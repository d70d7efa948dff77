"""Token files round-trip losslessly, with documents ordered by ID."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import varbyte
from ordermill.llm.queries import VOCABULARY
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    random_sentence,
    unpack_token_ids,
)


def test_varbyte_stores_lengths_in_separate_control_bytes():
    control, data = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 12), 0, 0, 0]
    with pytest.raises(ValueError):
        varbyte.decode(control, data[:-1], 5)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_varbyte_round_trip(values):
    encoded = varbyte.encode(np.array(values, np.uint32))
    assert varbyte.decode(*encoded, len(values)).tolist() == values


def test_stores_all_documents_in_order_with_tokens_ranked_by_frequency(
    spark, folder, tmp_path
):
    rng = random.Random(3)
    rows = EDGE_CASE_ROWS + [
        (doc_id, random_sentence(rng, 20)) for doc_id in [*range(-50, 0), *[77] * 90]
    ]
    rng.shuffle(rows)
    write_token_files(
        documents(spark, rows), folder, resolve_tokenizer_path(VOCABULARY), 1, shards=6
    )
    # Simulate an orphaned file from a failed task attempt.
    (tmp_path / "shards" / "0000000-lost.bin").write_bytes(b"unfinished")

    stored = sorted(read_token_files(folder).collect(), key=lambda row: row.start)
    expected = [(doc_id, (*reference_token_ids(text), 1)) for doc_id, text in rows]
    assert Counter(
        (row.doc_id, tuple(unpack_token_ids(row.ids))) for row in stored
    ) == Counter(expected)
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(d for d, _ in rows if d is not None),
    ]
    end_offsets = np.cumsum([row.n_tokens for row in stored]).tolist()
    assert [row.start for row in stored] == [0, *end_offsets[:-1]]

    token_counts = Counter(token for _, ids in expected for token in ids)
    ranked_tokens = sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert unpack_token_ids((tmp_path / "ranks.bin").read_bytes()) == ranked_tokens
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("shards/*.bin"))
        < 1.5 * token_counts.total()
    )
    shards = spark.read.parquet(str(tmp_path / "manifest")).collect()
    assert max(shard.n_documents for shard in shards) < 60


def test_read_fails_on_truncated_shard(spark, folder, tmp_path):
    folder = folder / "my tokens"
    write_token_files(
        documents(spark, [(1, "some text")]),
        folder,
        resolve_tokenizer_path(VOCABULARY),
        1,
    )
    [file] = tmp_path.glob("my tokens/shards/*.bin")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="shorter than the manifest"):
        read_token_files(folder).collect()


def test_empty_corpus_is_written_and_not_overwritten(spark, folder):
    write_token_files(
        documents(spark, []), folder, resolve_tokenizer_path(VOCABULARY), 1
    )
    assert read_token_files(folder).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), folder, resolve_tokenizer_path(VOCABULARY), 1
        )
