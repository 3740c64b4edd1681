"""Round-trip tests for token records: sequential, indexed and shuffled reads."""

import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from docketry.llm.encoding import Encoder, get_tokenizer_path
from docketry.llm.records import CorruptRecordError, TokenRecords, frame, scan_records
from tests.llm.support import create_documents_df, reference_token_ids, sample_texts
from tests.support import collect_rows

VOCABULARY = "word_bpe_49k.json"
ROWS = [(None, "no id"), (-7, "twice"), (-7, "twice")]
ROWS += [(i**5, text) for i, text in enumerate(sample_texts(150))]
EXPECTED_TOKEN_IDS = [reference_token_ids(VOCABULARY, text, 2) for _, text in ROWS]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, get_tokenizer_path(VOCABULARY), end_id=2)


@pytest.fixture(scope="module")
def folder(spark, encoder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("records")
    TokenRecords(spark, str(output_dir)).write(
        create_documents_df(spark, ROWS[::-1]), encoder
    )
    return output_dir


def test_shards_contain_framed_records_sorted_by_doc_id(folder):
    def compute_masked_crc(data: bytes) -> int:
        crc = zlib.crc32(data)
        return ((crc >> 15) + (crc % 2**15 << 17) + 0xA282EAD8) % 2**32

    shards = sorted(folder.glob("shards/*"))
    token_ids = []
    stream = io.BytesIO(b"".join(path.read_bytes() for path in shards))
    while length_prefix := stream.read(8):
        assert struct.unpack("<I", stream.read(4)) == (
            compute_masked_crc(length_prefix),
        )
        payload = stream.read(int.from_bytes(length_prefix, "little"))
        assert struct.unpack("<I", stream.read(4)) == (compute_masked_crc(payload),)
        token_ids.append(np.frombuffer(payload[10:], "<u2").tolist())
    assert token_ids == EXPECTED_TOKEN_IDS and len(shards) > 1


def test_full_indexed_and_shuffled_reads_are_consistent(spark, folder):
    records = TokenRecords(spark, str(folder))
    starts = accumulate(map(len, EXPECTED_TOKEN_IDS), initial=0)
    expected = [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(ROWS, starts, EXPECTED_TOKEN_IDS)
    ]
    assert sorted(collect_rows(records.read()), key=lambda row: row[1]) == expected
    assert collect_rows(records.read(records.index().filter("doc_id = 32"))) == [
        expected[5]
    ]
    shuffled, same_seed, other_seed = (
        collect_rows(records.read_shuffled(seed)) for seed in (1, 1, 2)
    )
    assert (
        shuffled == same_seed != other_seed
        and sorted(shuffled, key=lambda row: row[1]) == expected != shuffled
    )


def test_scan_detects_bit_flips_and_truncation():
    record = frame(5, np.array([70_000, 2], "<u4"))
    [(doc_id, ids)] = scan_records(io.BytesIO(record))
    assert (doc_id, ids.tolist()) == (5, [70_000, 2])
    for i in range(1, len(record)):
        # Deliberately corrupted for the test.
        for corrupted in (
            record[:i],
            record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                list(scan_records(io.BytesIO(corrupted)))


def test_empty_dataset_ignores_orphaned_shard_and_rejects_overwrite(
    spark, encoder, tmp_path
):
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards/000000-lost.records").write_bytes(
        frame(1, np.array([2], "<u2"))
    )
    records = TokenRecords(spark, str(tmp_path))
    records.write(create_documents_df(spark, []), encoder)
    assert records.read().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        records.write(create_documents_df(spark, ROWS), encoder)
