"""Detection of license notices and SPDX tags using a single Aho-Corasick automaton."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    flatten,
    lit,
    sort_array,
)

from tidewatch.llm.arrays import each_value, find_true_runs
from tidewatch.llm.columns import utf8_bytes, with_struct_fields
from tidewatch.llm.groups import get_arrow_schema
from tidewatch.llm.license_expressions import Terms, evaluate, to_postfix

# Maps each notice phrase (as lowercase words) to its license family.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = {
    **BASE_NOTICES,
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG = "spdx license identifier"

_SCAN_SCHEMA = (
    "n_words long, mentions array<struct<"
    "word: long, phrase: string, labels: array<string>, restriction: double>>"
)
# Lower-cases A to Z and maps every non-alphanumeric ASCII byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Find every license notice and ``SPDX-License-Identifier`` tag in the ``text`` column.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    phrase matches wherever its words appear consecutively. The expression after a tag is evaluated.

    Returns every row of ``docs`` with these columns added, replacing any with the same name:

    - ``n_words``;
    - ``mentions``, in text order: the zero-based index of the first ``word``, the ``phrase``, the
      license families as ``labels``, and their ``restriction`` score. A tag with no recognized
      license is labeled ``unknown``;
    - ``labels``: the distinct, sorted labels across all mentions;
    - ``restriction``: the maximum score across all mentions, from 0 (none found) to 1 (no reuse).

    Null text is treated as empty. Each text is scanned in full, independently of other rows and
    columns, so duplicate rows get identical results and empty input returns no rows.
    """
    result_type = pa.struct(get_arrow_schema(docs.sparkSession, _SCAN_SCHEMA))

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton()
        for phrase in (*notices, SPDX_TAG):
            pattern = _join_with_padding(
                phrase.encode().translate(_NORMALIZATION_TABLE).split()
            )
            automaton.add_word(pattern, (len(pattern), phrase))
        automaton.make_automaton()
        for texts in batches:
            yield pa.array(
                [_scan_text(text, automaton, notices) for text in each_value(texts)],
                result_type,
            )

    scanned_df = with_struct_fields(
        docs, arrow_udf(scan_batches, _SCAN_SCHEMA)(utf8_bytes("text"))
    )
    return scanned_df.withColumns(
        {
            "labels": sort_array(array_distinct(flatten("mentions.labels"))),
            "restriction": coalesce(array_max("mentions.restriction"), lit(0.0)),
        }
    )


def _join_with_padding(words: list[bytes]) -> str:
    """Join and pad words with single spaces, decoding as Latin-1 for one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan_text(text: bytes, automaton: Automaton, notices: Mapping[str, str]) -> tuple:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    padded = _join_with_padding(words)
    matches, word_idx, prev_start = [], 0, 0
    for start, phrase in sorted(
        (end + 1 - size, p) for end, (size, p) in automaton.iter(padded)
    ):
        word_idx += padded.count(" ", prev_start, start)
        prev_start = start
        matches.append((word_idx, phrase))

    spdx_terms = _parse_spdx_tags(
        text,
        normalized,
        [word_idx for word_idx, phrase in matches if phrase == SPDX_TAG],
    )
    mentions = []
    for word_idx, phrase in matches:
        terms = (
            spdx_terms[word_idx] if phrase == SPDX_TAG else Terms.of(notices[phrase])
        )
        mentions.append((word_idx, phrase, sorted(terms.labels), terms.restriction))
    return len(words), mentions


def _parse_spdx_tags(
    text: bytes, normalized: bytes, tag_indices: list[int]
) -> dict[int, Terms]:
    """Return each SPDX tag's terms by word index. An expression never extends past the next tag."""
    if not tag_indices:
        return {}
    word_starts, word_ends = find_true_runs(
        np.frombuffer(normalized, np.uint8) != ord(" ")
    )
    limits = [*word_starts[tag_indices[1:]], len(text)]
    terms = {}
    for word_idx, limit in zip(tag_indices, limits):
        tag_end = word_ends[word_idx + SPDX_TAG.count(" ")]
        terms[word_idx] = evaluate(
            to_postfix(text, tag_end + text.startswith(b":", tag_end), limit)
        )
    return terms
