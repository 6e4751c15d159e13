import numpy as np
import pyarrow as pa
import pytest

from tableaudit.llm.arrays import RollingHash, split_words
from tableaudit.llm.blocks import DocumentBlocks, decode_packets, encode_packets
from tests.helpers import assert_same_table
from tests.llm.corpus import THUE_MORSE, make_skewed_df


@pytest.mark.parametrize("hot_id", ["1", "NULL"])
def test_hot_key_is_spread_across_blocks_regardless_of_input_partitioning(
    spark, either_join, monkeypatch, hot_id
):
    def with_block(block: int, rows: pa.Table) -> pa.Table:
        return rows.append_column("block", [np.full(len(rows), block)])

    def assign_blocks(docs):
        return DocumentBlocks(docs, 4000).map(
            with_block, "doc_id bigint, text string, block bigint"
        )

    monkeypatch.setattr("tableaudit.llm.blocks._COPIES_PER_RUN", 300)
    docs = make_skewed_df(spark, hot_id).drop("source")
    blocks = assign_blocks(docs)
    assert max(size for _, size in blocks.groupBy("block").count().collect()) < 300
    assert_same_table(blocks.drop("block"), docs)
    assert_same_table(blocks, assign_blocks(docs.repartition(5)))


def test_compressed_and_uncompressed_packets_decode_in_source_order():
    values = {
        2: np.arange(1000) - 2**62,
        0: np.arange(500),
        1: np.arange(6),
        3: np.arange(0),
    }
    packets = pa.concat_tables(
        encode_packets(source, payload % 2, payload, payload > 2)
        for source, payload in values.items()
    )
    assert set(packets["compressed"].to_pylist()) == {True, False}
    expected = [
        (source, value, value > 2)
        for source in sorted(values)
        for value in values[source][1::2]
    ]
    assert (
        list(zip(*decode_packets(packets.filter(packets["target"].to_numpy() == 1), 2)))
        == expected
    )
    assert [len(column) for column in decode_packets(packets.slice(0, 0), 2)] == [
        0,
        0,
        0,
    ]


def test_rolling_hash_depends_on_content_not_offset():
    data = np.frombuffer(b"abc\x00" + b"." * 10_000 + b"abc", np.uint8)
    first, longer, last = RollingHash(data).of(
        np.array([0, 0, 10_004]), np.array([3, 4, 10_007])
    )
    assert first == last != longer


def test_word_keys_match_only_for_identical_words():
    words = [
        *THUE_MORSE,
        *(
            "a" * length + suffix
            for length in range(40)
            for suffix in ("b", "\0", "\0\0", "b" + "a" * 9)
        ),
    ]
    keys = split_words(pa.array([" ".join(words * 2)])).keys
    assert (
        len(set(keys)) == len(words)
        and keys[: len(words)].tolist() == keys[len(words) :].tolist()
    )


def test_partition_count_scales_with_block_count(spark):
    sizes = DocumentBlocks(make_skewed_df(spark), 500).map(
        lambda _, rows: pa.table({"size": [len(rows)]}), "size bigint"
    )
    assert sizes.selectExpr("spark_partition_id()").distinct().count() > 12


def test_words_split_on_ascii_whitespace_and_document_boundaries():
    words = split_words(pa.array(["skipped", "a\vb\xa0c", "", "a"])[1:])
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == ["a", "b\xa0c", "a"]
    assert words.offsets.tolist() == [0, 2, 2, 3] and words.keys[0] == words.keys[2]
