"""Corpus-wide removal of exact and near-duplicate lines."""

from __future__ import annotations

import io
import unicodedata
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    split,
    struct,
    transform,
)

from fraudmart.llm.arrays import (
    split_batches,
    kept,
    coalesce_batches,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from fraudmart.llm.edit_join import find_similarity_edges
from fraudmart.llm.frames import (
    KEY_COLUMNS,
    join_results,
    quoted_col,
    select_keyed_text,
    materialise,
)
from fraudmart.llm.text import SPACE, CharacterMap
from fraudmart.operators.graphs import connected_components
from fraudmart.operators.joins import salted_lookup_join

_NEWLINE = ord("\n")
_NORMALISE_CHUNK_BYTES = 1 << 20
_LINE_TYPES = {
    "id": "long",
    "version": "long",
    "line": "int",
    "node": "binary",
    "length": "long",
    "text": "string",
}


def remove_repeated_lines(
    docs: DataFrame,
    similarity: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate similar lines across documents, and add ``n_lines`` and ``n_removed``.

    Texts are split on line feeds. For comparison, lines are lowercased and each run of non-alphanumeric
    characters is collapsed to one space. Two lines share an edge if their edit similarity is at least
    ``similarity``. Each connected component keeps only its first line in the document with the
    smallest id, with null ids sorting first.

    Lines without a letter or digit are always kept. A null text stays null and has no lines; a text
    whose lines are all removed becomes empty. Rows with the same id and text are treated as one
    document and get the same result; other columns pass through.
    """
    texts = select_keyed_text(docs, id_col, text_col)
    lines = materialise(
        _explode_lines(texts, *KEY_COLUMNS, "line", "node", "length"), "lines"
    )
    nodes = materialise(lines.groupBy("node", "length").count(), "distinct-lines")

    # Normalise a second time to avoid materialising the text of every duplicate.
    distinct_lines = _explode_lines(texts, "node", "length", "text").distinct()
    edges = find_similarity_edges(
        distinct_lines, Fraction(similarity).limit_denominator(10**6), lengths=nodes
    )

    # Most lines have no exact or near duplicate, so exclude them before finding each component's first occurrence.
    duplicate_nodes = (
        nodes.where("count > 1")
        .select("node")
        .join(connected_components(edges), "node", "full")
    )
    components = duplicate_nodes.selectExpr(
        "node", "coalesce(component, node) AS component"
    )
    members = salted_lookup_join(lines, components, "node", salt="id", how="inner")
    members = materialise(
        members.select(*KEY_COLUMNS, "line", "component"), "repeated-lines"
    )
    line_key = struct(*KEY_COLUMNS, "line")
    first_occurrences = members.groupBy("component").agg(
        F.min(line_key).alias("keeper")
    )
    duplicates = salted_lookup_join(
        members, first_occurrences, "component", salt="id", how="inner"
    ).where(line_key != col("keeper"))
    removals = materialise(
        duplicates.groupBy(*KEY_COLUMNS).agg(collect_set("line").alias("lines")),
        "surplus-lines",
    )
    return _remove_lines(docs, removals, id_col, text_col)


def _explode_lines(texts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per line that has a letter or digit. Only ``columns`` are sent back to the JVM."""
    schema = ", ".join(f"{name} {_LINE_TYPES[name]}" for name in columns)
    return texts.mapInArrow(
        lambda batches: coalesce_batches(
            lines.select(columns) for lines in _extract_line_records(batches)
        ),
        schema,
    )


def _remove_lines(
    docs: DataFrame, removals: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    joined, temp_col = join_results(docs, removals, id_col, text_col)
    removed = coalesce(col(temp_col)["lines"], array().cast("array<int>"))
    # Exploding a single-element array stops the optimiser from re-evaluating the split for each line.
    parts = struct(
        split(quoted_col(text_col), "\n").alias("lines"), removed.alias("removed")
    )
    joined = joined.withColumn(temp_col, explode(array(parts)))
    lines = col(temp_col)["lines"]
    removed = col(temp_col)["removed"]
    retained = array_except(sequence(lit(0), array_size(lines) - 1), removed)
    output_columns = {
        text_col: array_join(transform(retained, lambda index: lines[index]), "\n"),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_removed": array_size(removed).cast("long"),
    }
    return joined.withColumns(output_columns).drop(temp_col)


def _normalise_char(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return ord(character.lower()[0])
    return _NEWLINE if character == "\n" else SPACE


_ASCII_NORMALISATION_TABLE = bytes(
    _normalise_char(chr(byte)) if byte < 0x80 else byte for byte in range(256)
)


def _normalise_utf8(char_map: CharacterMap, text: bytes) -> np.ndarray:
    """Normalise each character of valid UTF-8 text, decoding only the non-ASCII characters."""
    normalised = np.frombuffer(
        bytearray(text).translate(_ASCII_NORMALISATION_TABLE), np.uint8
    )
    non_ascii_indices = np.flatnonzero(normalised >= 0x80)
    old_bytes = normalised.take(non_ascii_indices)
    code_points, _ = char_map(pa.array([old_bytes.tobytes()]))
    new_bytes = np.frombuffer(str(code_points.data, "utf-32-le").encode(), np.uint8)
    old_starts, new_starts = (
        np.flatnonzero(encoded & 0xC0 != 0x80) for encoded in (old_bytes, new_bytes)
    )
    if len(old_bytes) != len(new_bytes) or (old_starts != new_starts).any():
        # Some characters changed byte length. None normalises to zero, so zeros can mark the ASCII positions.
        non_ascii_indices = concat_ranges(
            non_ascii_indices.take(old_starts) - old_starts + new_starts,
            np.diff(new_starts, append=len(new_bytes)),
        )
        ascii_bytes = kept(normalised, normalised < 0x80)
        normalised = np.zeros(len(ascii_bytes) + len(new_bytes), np.uint8)
        normalised[non_ascii_indices] = new_bytes
        normalised[normalised == 0] = ascii_bytes
    else:
        normalised[non_ascii_indices] = new_bytes
    return normalised


def _normalise_lines(
    char_map: CharacterMap, texts: pa.Array
) -> tuple[list[bytes], np.ndarray]:
    """Return all normalised lines as UTF-8, and the line count of each text. Invalid UTF-8 decodes to U+FFFD."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    joined = b"\n".join([*encoded, b""])
    line_ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == _NEWLINE)
    n_lines = np.diff(
        np.searchsorted(
            line_ends, lengths_to_offsets([len(text) + 1 for text in encoded])
        )
    )
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        joined = joined.decode(errors="replace").encode()
    normalised = _normalise_utf8(char_map, joined)
    keep_mask = normalised != SPACE
    keep_mask[:-1] |= normalised[1:] > SPACE
    return list(map(bytes.strip, io.BytesIO(kept(normalised, keep_mask)))), n_lines


def _extract_line_records(batches):
    char_map = CharacterMap(_normalise_char)
    for chunk in split_batches(batches, _NORMALISE_CHUNK_BYTES):
        lines, n_lines = _normalise_lines(char_map, chunk["text"])
        line_texts = pa.array(lines, pa.binary()).view(pa.string())
        lengths, doc_indices = pc.utf8_length(line_texts).to_numpy().astype(
            np.int64
        ), owners(lengths_to_offsets(n_lines))
        columns = {name: chunk[name].take(doc_indices) for name in KEY_COLUMNS}
        columns["line"] = concat_ranges(0, n_lines).astype(np.int32)
        columns["node"] = pa.array(
            list(map(xxhash.xxh3_128_digest, lines)), pa.binary()
        )
        yield pa.record_batch(columns | {"length": lengths, "text": line_texts}).filter(
            lengths > 0
        )
