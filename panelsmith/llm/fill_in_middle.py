"""Generate fill-in-the-middle (FIM) examples using a secondary sort.

See Bavarian et al., "Efficient training of language models to fill in the middle" (2022). Each text
is split at two boundaries between *units*, which are runs of ASCII letters or single other
characters. Its prefix, suffix and middle are then emitted in the order given by its FIM format
(``form``), each preceded by a sentinel.

Sections are emitted as *pieces* with a bounded number of units, keyed by row and by position in the
output. A single shuffle partitions them by row and sorts them within partitions, the DataFrame
equivalent of ``repartitionAndSortWithinPartitions``, so consumers can stream each output without
holding it in memory. Restoration parses the sentinels in that stream, assigns each piece a sort key
for its original order and re-sorts the partition without another shuffle.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, get, split, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelsmith.llm import arrays
from panelsmith.llm.tables import sanitize_utf8

PLAIN_FORMAT = "plain"
# Sentinels for the prefix, middle and suffix, and the section order for each FIM format.
SENTINELS = ("<P>", "<M>", "<S>")
FIM_FORMATS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

_SENTINEL_BYTES = [sentinel.encode() for sentinel in SENTINELS]
_BATCH_BYTES = 1 << 20
_BATCH_ROWS = 4096
_METADATA_SCHEMA = "struct<doc_id: long, n_units: long, form: string, prefix_chars: long, middle_chars: long>"
_PIECE_SCHEMA = f"row binary, position long, data binary, facts {_METADATA_SCHEMA}"

ROUND_TRIP_DIGESTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
        [('0x' || sha256('1:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h,
        least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high
    FROM documents
), cut AS (
    SELECT *, coalesce(array_to_string(units[1 : low], ''), '') AS prefix,
        coalesce(array_to_string(units[low + 1 : high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1 :], ''), '') AS suffix,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN whole
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""


@dataclass(frozen=True)
class FimConfig:
    """Configuration for the FIM transformation.

    Attributes:
        seed: Determines the split points and format together with ``doc_id``. Vary it per epoch.
        percent_cut: Percentage of texts to transform.
        percent_spm: Percentage of transformed texts that use suffix-prefix-middle order.
        piece_units: Maximum number of units per piece. Does not affect the results.
    """

    seed: int = 1
    percent_cut: int = 90
    percent_spm: int = 20
    piece_units: int = 2048

    def choose(
        self, doc_id: int | None, text: bytes, n_units: int
    ) -> tuple[str, int, int]:
        """Return the FIM format for a text and the unit indices at which its prefix and middle end."""
        digest = hashlib.sha256(
            f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        split_a, split_b, fim_draw, format_draw = (
            int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)
        )
        if (
            not text
            or fim_draw % 100 >= self.percent_cut
            or any(sentinel in text for sentinel in _SENTINEL_BYTES)
        ):
            return PLAIN_FORMAT, 0, 0
        fim_format = "spm" if format_draw % 100 < self.percent_spm else "psm"
        return fim_format, *sorted((split_a % (n_units + 1), split_b % (n_units + 1)))


def build_fim_pieces(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Return each FIM output as ``row, position, data`` pieces, partitioned by row and sorted by position.

    The first piece of each row carries its metadata in ``facts``: ``doc_id``, ``n_units``, ``form``,
    and the code point counts ``prefix_chars`` and ``middle_chars``, which are null for plain texts.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Very long
    texts simply produce more pieces. A null ID is hashed as an empty string. Duplicate rows each
    produce their own identical output. Other columns are ignored, and empty input yields no pieces.
    """

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Build a unique row key that is stable across task retries, regardless of row order.
        partition_id = TaskContext.get().partitionId()
        seen_counts = Counter()
        for batch in batches:
            for batch_slice in arrays.text_batch_slices(batch["text"], _BATCH_BYTES):
                doc_ids, texts = batch[batch_slice].columns
                for doc_id, (text, unit_offsets) in zip(
                    doc_ids.to_pylist(), _iter_unit_offsets(texts)
                ):
                    content_key = xxhash.xxh3_128_digest(text) + repr(doc_id).encode()
                    seen_counts[content_key] += 1
                    row_key = xxhash.xxh3_128_digest(
                        content_key, partition_id << 32 | seen_counts[content_key]
                    )
                    yield from _generate_pieces(
                        row_key, doc_id, text, unit_offsets, config
                    )

    texts = docs.select(
        col("doc_id").cast("long"), sanitize_utf8().cast("binary").alias("text")
    )
    return (
        _map_partitions_batched(texts, split_documents, _PIECE_SCHEMA)
        .repartition("row")
        .sortWithinPartitions("row", "position")
    )


def assemble_pieces(pieces: DataFrame) -> DataFrame:
    """Concatenate the output of ``build_fim_pieces``, returning each row's metadata and FIM ``text``."""

    def concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (_, _, data, metadata), rest in _group_pieces_by_row(batches):
            yield b"".join([data, *map(itemgetter(2), rest)]), metadata

    assembled = _map_partitions_batched(
        pieces, concat_pieces, f"data binary, facts {_METADATA_SCHEMA}"
    )
    return assembled.select("facts.*", col("data").cast("string").alias("text"))


def compute_round_trip_digests(pieces: DataFrame) -> DataFrame:
    """Return the metadata, ``output_sha256`` and ``restored_sha256`` for each row from ``build_fim_pieces``.

    ``restored_sha256`` is the digest of the text reconstructed from only the output and its format.
    Both digests are computed incrementally, one piece at a time.
    """

    def hash_and_rekey(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for first, rest in _group_pieces_by_row(batches):
            metadata = first[3]
            digest = hashlib.sha256()
            section = 0
            for row_key, position, data, _ in chain([first], rest):
                digest.update(data)
                if metadata["form"] != PLAIN_FORMAT and data[:3] in _SENTINEL_BYTES:
                    section = _SENTINEL_BYTES.index(data[:3])
                    data = data[3:]
                yield row_key, section << 48 | position, data, None, None
            yield row_key, -1, b"", metadata, digest.hexdigest()

    def hash_restored_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (*_, metadata, output_digest), rest in _group_pieces_by_row(batches):
            digest = hashlib.sha256()
            for piece in rest:
                digest.update(piece[2])
            yield metadata, output_digest, digest.hexdigest()

    rekeyed = _map_partitions_batched(
        pieces, hash_and_rekey, f"{_PIECE_SCHEMA}, output_sha256 string"
    )
    schema = f"facts {_METADATA_SCHEMA}, output_sha256 string, restored_sha256 string"
    digests = _map_partitions_batched(
        rekeyed.sortWithinPartitions("row", "position"), hash_restored_text, schema
    )
    return digests.select("facts.*", "output_sha256", "restored_sha256")


def restore_text(text: Column, fim_format: Column) -> Column:
    """Reconstruct the original text from the output of ``assemble_pieces``."""
    sections = split(text, "|".join(SENTINELS))
    restored = when(fim_format == PLAIN_FORMAT, text)
    for name, order in FIM_FORMATS.items():
        parts = [
            get(sections, order.index(section) + 1) for section in range(len(order))
        ]
        restored = restored.when(fim_format == name, concat(*parts))
    return restored


def _iter_unit_offsets(texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield each text with the byte offsets of its unit boundaries, including the end offset."""
    data, bounds = arrays.byte_view(texts)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.append(data & 0xC0 != 0x80, True)
    is_boundary[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    first_unit_indices = np.searchsorted(offsets, bounds).tolist()
    for text, (first, last) in zip(texts.to_pylist(), pairwise(first_unit_indices)):
        yield text, offsets[first : last + 1] - offsets[first]


def _generate_pieces(
    row_key: bytes,
    doc_id: int | None,
    text: bytes,
    unit_offsets: np.ndarray,
    config: FimConfig,
) -> Iterator[tuple]:
    n_units = len(unit_offsets) - 1
    fim_format, prefix_end, middle_end = config.choose(doc_id, text, n_units)
    sections = [(b"", 0, n_units)]
    char_counts = [None, None]
    if fim_format != PLAIN_FORMAT:
        spans = list(pairwise((0, prefix_end, middle_end, n_units)))
        sections = [
            (_SENTINEL_BYTES[section], *spans[section])
            for section in FIM_FORMATS[fim_format]
        ]
        char_counts = [
            len(text[unit_offsets[start] : unit_offsets[stop]].decode())
            for start, stop in spans[:2]
        ]
    position = 0
    metadata = (doc_id, n_units, fim_format, *char_counts)
    for sentinel, start, stop in sections:
        for unit_idx in range(start, max(stop, start + 1), config.piece_units):
            data = (
                sentinel
                + text[
                    unit_offsets[unit_idx] : unit_offsets[
                        min(stop, unit_idx + config.piece_units)
                    ]
                ]
            )
            yield row_key, position, data, metadata
            position = position + len(data)
            sentinel = b""
            metadata = None


def _group_pieces_by_row(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Yield each row's first piece and a lazy iterator over its remaining pieces."""
    pieces = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    return ((next(group), group) for _, group in groupby(pieces, itemgetter(0)))


def _map_partitions_batched(
    df: DataFrame, func: Callable[[Iterator], Iterator[tuple]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches and emit its rows as size-bounded Arrow batches."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    data_idx = schema.get_field_index("data")

    def map_and_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in func(batches):
            buffer.append(row)
            n_bytes += len(row[data_idx]) if data_idx >= 0 else 0
            if n_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
                yield pa.record_batch(list(zip(*buffer)), schema=schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)

    return df.mapInArrow(map_and_batch, ddl)
