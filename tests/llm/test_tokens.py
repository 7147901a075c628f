"""Encoding, counting, packing and sequence files against the tokenizer library itself."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from daybook.llm import packing, sequence_files, token_counts
from daybook.llm.encode import tokenizer_file
from daybook.session import work_dir

# Made-up texts with odd spacing, special strings, scripts without spaces and repeated rows.
TEXTS = [
    None,
    "",
    " ",
    "Plain words, and more words.",
    "Plain words, and more words.",
    "it's  two   spaces\n\n and\ttabs \r\n end  ",
    "x<|endoftext|> y <|startoftext|>.z",
    "Élan vital: où est-ce ? ½ × ÷ a b   c　d",
    "漢字かな交じり文。" * 40,
    "été . ,.;: !?? a.b c,d ''s 'S we'll",
    "word " * 3000 + "end",
    "a" * 5000,
    "😀 emoji 👩‍👩‍👧 \u0085 next \x0b vertical \x0c feed",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def library_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("chunk_chars", [7, 1_000_000])
def test_token_counts_equal_the_library_for_any_chunk_length(docs, chunk_chars):
    got = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), chunk_chars).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {
        i: len(ids) for i, ids in enumerate(library_ids("byte_bpe_50k.json"))
    }
    assert {r.doc_id: r.n_bytes for r in got} == {i: len((t or "").encode()) for i, t in enumerate(TEXTS)}


def test_packing_places_every_id_once_without_gaps(docs):
    length = 64
    pieces = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), sequence_tokens=length)
    rows = pieces.collect()
    for i, ids in enumerate(library_ids("byte_bpe_50k.json")):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == np.array([*ids, 0], "<u4").tobytes()
        assert {r.doc_tokens for r in own} == {len(ids) + 1}
    sequences = {r.sequence_id: r for r in packing.sequences(pieces).collect()}
    sizes = [len(sequences[s].ids) // 4 for s in sorted(sequences)]
    assert sorted(sequences) == list(range(len(sequences)))
    assert set(sizes[:-1]) == {length} and 0 < sizes[-1] <= length
    for s, sequence in sequences.items():
        own = sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)]).tolist()[:-1]
        assert [tuple(b) for b in sequence.boundaries] == [(r.offset, r.doc_id) for r in own]


def test_sequence_files_give_back_every_document_in_order(spark, docs):
    files = sequence_files.write_sequences(docs, tokenizer_file("word_bpe_49k.json"), work_dir(spark, "test"))
    got = sorted(sequence_files.read_documents(files).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, ids in zip(got, library_ids("word_bpe_49k.json"), strict=True):
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids) + 1, crc([*ids, 2]))
        start += row.n_tokens


def test_sequence_file_has_equal_lengths_and_masks_padding(tmp_path):
    path = str(tmp_path / "x.arrow")
    writer = sequence_files.SequenceWriter(path, "<u2", length=4)
    ids = np.arange(1, 4100)
    for part in np.array_split(ids, 7):
        writer.write(part)
    writer.close()
    reader = sequence_files.SequenceReader(path)
    assert reader.tokens(2000, 4099).tolist() == ids[2000:4099].tolist()
    last, mask = reader[1024]
    assert last.tolist() == [4097, 4098, 4099, 0] and mask.tolist() == [True, True, True, False]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    assert token_counts.count_tokens(none, path).count() == 0
    assert packing.pack(none, path).count() == 0
    assert sequence_files.read_documents(
        sequence_files.write_sequences(none, path, work_dir(spark, "test"))
    ).count() == 0
