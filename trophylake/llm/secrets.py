"""Detect credentials in text using regex patterns and tokenizer compression ratio.

A vocabulary trained on ordinary text averages about four characters per token on prose or code,
but fewer than two on random strings.
"""

import base64
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from trophylake.llm.corpus import read_table, text_or_empty
from trophylake.llm.tasks import limit_arrow_batch_size, map_texts, cache_per_worker
from trophylake.llm.tokenizing import resolve_vocabulary_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CHARS_PER_TOKEN = 2.2
PLACEHOLDER = "[SECRET]"

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""({_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
_CANDIDATE = re.compile("[A-Za-z0-9+/_-]{20,}={0,2}")
# Every span contains a match for this pattern, so non-matching texts are never converted to Python strings.
_PREFILTER_PATTERN = f"(?i:{_KEYWORDS})|[A-Za-z0-9+/_-]{{20}}"

# Allowlist of random-looking public identifiers: UUIDs, subresource integrity hashes and content addresses.
_KNOWN_ID_PATTERN = re.compile(
    r"(?:.*[/_-])?(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})|sha(?:1|256|384|512)-.*|Qm[1-9A-HJ-NP-Za-km-z]{44}"
)
# Labels that mark the immediately following string as a digest or encoded media.
_DIGEST_LABEL = re.compile(
    r"(?<![a-z])(?:md5|sha-?\d+|crc32|commit|revision|checksum|digest|etag|fingerprint|base64)(?:sum)?\W{1,4}\Z",
    re.IGNORECASE,
)
_LABEL_LOOKBACK_CHARS = 24
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Random letters average about 1.65 per token; words in a language the vocabulary does not cover average 2 or more.
_MAX_RANDOM_LETTERS_PER_TOKEN = 1.8
_MIN_DISTINCT_CHARS = 8
_ALPHABET_START = "abcdefgh"
# BPE merging is superlinear in input length, so long strings are encoded in chunks.
_ENCODE_BATCH_SIZE = 4096

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


class SecretScanner:
    """Finds secrets in a text as ``(kind, start, end)`` spans, with code point offsets and an exclusive end."""

    def __init__(
        self, ranks_data: bytes, max_chars_per_token: float = MAX_CHARS_PER_TOKEN
    ):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_data.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._max_chars_per_token = max_chars_per_token

    def spans(self, text: str) -> list[Span]:
        findings = [
            ("assign", *match.span())
            for match in _ASSIGNMENT.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
        ]
        findings += [
            (kind, *match.span())
            for kind, pattern in _SECRET_PATTERNS.items()
            for match in pattern.finditer(text)
        ]
        findings += [
            ("random", *match.span())
            for match in _CANDIDATE.finditer(text)
            if self._is_random(match)
        ]
        return sorted(findings, key=lambda span: span[1])

    def chars_per_token(self, text: str) -> float:
        return len(text) / self._tokens(text)

    def _is_random(self, match: re.Match) -> bool:
        if (
            _is_filler(match[0])
            or _is_known_digest(match)
            or self._is_identifier(match[0])
        ):
            return False
        return self.chars_per_token(match[0]) <= self._max_chars_per_token

    def _is_identifier(self, candidate: str) -> bool:
        """Detect numbers (no letters) and names or paths, which may compress poorly until split into words."""
        parts = _NAME_PART.findall(candidate)
        normalized = "".join(f" {part}" for part in parts).lower()
        return not parts or sum(
            map(len, parts)
        ) > _MAX_RANDOM_LETTERS_PER_TOKEN * self._tokens(normalized)

    def _tokens(self, text: str) -> int:
        chunks = (
            text[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(text), _ENCODE_BATCH_SIZE)
        )
        return sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)


def find_secrets(
    documents: DataFrame,
    ranks_path: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row: ``kind, start, end`` structs sorted by start, then by kind in this order:

    * ``assign``: a keyword such as ``password`` or ``api_key`` and its assigned value of 6 or more characters.
    * ``access``: a cloud access key id of 20 or more characters.
    * ``hex``: 24 or more lowercase hexadecimal digits.
    * ``random``: 20 or more characters averaging at most ``max_chars_per_token`` with the vocabulary in
      ``ranks_path``, excluding identifiers, numbers, paths, filler, UUIDs and labelled digests.

    Spans of different kinds may overlap. No shuffle is required. Null and empty texts have no spans,
    rows with null or duplicate ids are scanned as usual, and other columns are ignored.
    """
    get_scanner = _shared_scanner(
        documents.sparkSession, ranks_path, max_chars_per_token
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans: list[list[Span]] = [[]] * len(texts)
        for row, text in _iter_candidate_texts(texts):
            spans[row] = get_scanner().spans(text)
        return pa.array(spans, _SPANS_TYPE)

    spans = map_texts(
        scan_batch,
        "array<struct<kind: string, start: long, end: long>>",
        text_or_empty(),
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_secrets(
    documents: DataFrame,
    ranks_path: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the spans of ``text`` detected by ``find_secrets``, preserving all rows, columns and nulls."""
    get_scanner = _shared_scanner(
        documents.sparkSession, ranks_path, max_chars_per_token
    )

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted: list[str | None] = [None] * len(texts)
        for row, text in _iter_candidate_texts(texts):
            if spans := get_scanner().spans(text):
                redacted[row] = placeholder.join(_split_around_spans(text, spans))
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text", coalesce(map_texts(redact_batch, "string", text_or_empty()), "text")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's span counts by kind, a digest of its pattern-based spans, and all spans as a string."""
    secrets_df = find_secrets(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return secrets_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("random")).cast("long").alias("n_random"),
    )


def _shared_scanner(
    spark: SparkSession, ranks_path: str | None, max_chars_per_token: float
) -> Callable[[], SecretScanner]:
    limit_arrow_batch_size(spark)
    return cache_per_worker(
        spark,
        SecretScanner,
        resolve_vocabulary_path(ranks_path, RANKS_FILE).read_bytes(),
        max_chars_per_token,
    )


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _is_filler(candidate: str) -> bool:
    """Detect strings with few distinct characters or an alphabet sequence, which compress poorly but are not random."""
    return (
        len(set(candidate)) < _MIN_DISTINCT_CHARS
        or _ALPHABET_START in candidate.lower()
    )


def _is_known_digest(match: re.Match) -> bool:
    label = _DIGEST_LABEL.search(
        match.string, max(0, match.start() - _LABEL_LOOKBACK_CHARS), match.start()
    )
    return bool(label or _KNOWN_ID_PATTERN.fullmatch(match[0]))


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the text before, between and after ``spans``, which must be sorted by start and may overlap."""
    yield text[: spans[0][1]]
    max_end = spans[0][2]
    for _, start, end in spans:
        if start > max_end:
            yield text[max_end:start]
        max_end = max(max_end, end)
    yield text[max_end:]
