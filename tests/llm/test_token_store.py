import random
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, settings, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus,
    create_edge_case_corpus,
    generate_prose,
)
from tillworks.llm import queries
from tillworks.llm.token_store import (
    FileLayout,
    read_documents,
    read_token_range,
    read_tokens,
    write_tokens,
)

EOS_TOKEN_ID = 2
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_token_column_chunk(row_group):
    chunks = map(row_group.column, range(row_group.num_columns))
    return next(
        chunk for chunk in chunks if chunk.path_in_schema.startswith("token_ids")
    )


def test_edge_case_rows_are_stored_contiguously_in_id_order(
    spark, tmp_path, library_tokenizer
):
    rows = [*EDGE_CASE_ROWS, (11, "a  <|endoftext|> it's\n\n b")]
    with settings(spark, NO_COALESCE_CONF):
        write_tokens(
            create_corpus(
                spark,
                rows,
                create_edge_case_corpus(spark, "shard", "n_tokens").columns[2:],
            ),
            str(tmp_path),
            EOS_TOKEN_ID,
        )
    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (doc_id, [*library_tokenizer.encode(text or "").ids, EOS_TOKEN_ID])
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.token_ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.token_ids) for row in stored_rows[:-1]),
    ]

    stream = [token for row in stored_rows for token in row.token_ids]
    for start, end in [
        (3, 90),
        (len(stream) // 2, len(stream) + 5),
        (4, 4),
        (len(stream), len(stream) + 1),
    ]:
        range_rows = (
            read_token_range(spark, str(tmp_path), start, end)
            .orderBy("start")
            .collect()
        )
        assert [token for row in range_rows for token in row.token_ids] == stream[
            start:end
        ]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_selective_read_skips_pages_of_other_documents(
    spark, tmp_path, library_tokenizer, encoding, stored_as
):
    rng = random.Random(12)
    texts = [generate_prose(rng, 100) for _ in range(600)]
    layout = FileLayout(encoding, row_group_bytes=64 * 1024, page_rows=16)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_tokens(
            create_corpus(spark, enumerate(texts)),
            str(tmp_path),
            EOS_TOKEN_ID,
            layout=layout,
        )
    (file,) = (tmp_path / "tokens").glob("part-*")
    metadata = pq.ParquetFile(file).metadata
    chunk = get_token_column_chunk(metadata.row_group(0))
    assert (
        metadata.num_row_groups > 1
        and chunk.has_offset_index
        and stored_as in "".join(chunk.encodings)
    )
    assert metadata.row_group(0).column(0).has_column_index

    # Deliberately corrupt the later token pages of the first row group, so a read fails unless it skips them.
    (file.parent / f".{file.name}.crc").unlink()
    with file.open("r+b") as handle:
        handle.seek(
            (chunk.dictionary_page_offset or chunk.data_page_offset)
            + chunk.total_compressed_size // 2
        )
        handle.write(b"\xff" * (chunk.total_compressed_size // 2))
    stored_df = read_tokens(spark, str(tmp_path))
    first_doc_tokens = [*library_tokenizer.encode(texts[0]).ids, EOS_TOKEN_ID]
    assert [row.token_ids for row in stored_df.filter("doc_id = 0").collect()] == [
        first_doc_tokens
    ]
    assert [
        row.token_ids for row in read_token_range(spark, str(tmp_path), 2, 9).collect()
    ] == [first_doc_tokens[2:9]]
    assert len(stored_df.drop("token_ids").collect()) == len(texts)


def test_selective_read_prunes_files_of_other_shards(spark, tmp_path):
    store_dir = str(tmp_path / "store [1]")
    with settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.files.maxRecordsPerFile": "3"}
    ):
        write_tokens(
            create_corpus(
                spark, [(None, "a"), *((doc_id, "a") for doc_id in range(80))]
            ),
            store_dir,
            EOS_TOKEN_ID,
        )

    def count_token_files(df):
        return sum("/tokens/" in path for path in df.inputFiles())

    assert count_token_files(read_tokens(spark, store_dir)) == 8
    assert (
        count_token_files(read_documents(spark, store_dir, 40, 40))
        == count_token_files(read_token_range(spark, store_dir, 82, 84))
        == 1
    )
    subset_df = read_documents(spark, store_dir, -5, 33).select("doc_id", "start")
    assert_same_rows(subset_df, [(doc_id, 2 + 2 * doc_id) for doc_id in range(34)])
    assert read_documents(spark, store_dir, 80, 90).isEmpty()


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))
    write_tokens(create_corpus(spark, []), str(tmp_path), EOS_TOKEN_ID)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_tokens(create_corpus(spark, [(1, "a")]), str(tmp_path), EOS_TOKEN_ID)


def test_query_matches_library_tokenizer(spark, shop_dir, library_tokenizer):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(shop_dir, "documents")
    )
    token_sequences = [
        [*encoding.ids, EOS_TOKEN_ID]
        for encoding in library_tokenizer.encode_batch([text for _, text in docs])
    ]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), ids, start in zip(
            docs, token_sequences, accumulate(map(len, token_sequences), initial=0)
        )
    ]
    assert_same_rows(queries.stored_tokens(spark, shop_dir), expected)
