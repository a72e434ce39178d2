"""Extract the main text of HTML pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags get negative scores, based on how often similar tokens are content in
labelled pages. A single pass finds the span with the highest total score.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.markup import Token, tokenize_html
from deedbook.llm.texts import map_text_batches, sanitize_text

# (is_tag, kind, zone). The zone is inside or outside the page's article, falling back to its main text block.
Feature = tuple[bool, str, str]
Weights = Mapping[Feature, float]

# Prior content rates per zone, and the pseudo-count that weights them against labelled data.
_ZONES = "in article", "beside article", "in bulk", "beside bulk"
_PRIOR_CONTENT_RATES = {
    (False, "prose"): (0.95, 0.02, 0.95, 0.25),
    (False, "loose"): (0.95, 0.02, 0.9, 0.15),
    (False, "link"): (0.5, 0.02, 0.5, 0.02),
    (True, "prose"): (0.95, 0.02, 0.95, 0.25),
    (True, "link"): (0.55, 0.02, 0.55, 0.05),
    (True, "layout"): (0.8, 0.02, 0.7, 0.05),
}
_PRIOR_TOKEN_COUNT = 20
# Clip probabilities away from 0 and 1 to bound each token's score.
_PROBABILITY_EPSILON = 0.005


def label_by_markup(pages_df: DataFrame, *, html: str = "html") -> DataFrame:
    """Select pages with exactly one ``article`` element and label that element as their content."""
    html_col = sanitize_text(html)
    start = F.instr(html_col, "<article").alias("content_start")
    end = F.instr(html_col, "</article").alias("content_end")
    single_article_df = pages_df.select(html_col.alias("html"), start, end).where(
        F.regexp_count("html", F.lit("<article")) == 1
    )
    return single_article_df.where("content_start < content_end")


def learn_weights(labelled_df: DataFrame) -> Weights:
    """Learn weights from all ``html`` pages, labelled with ``content_start`` and ``content_end`` in code points.

    If p is the fraction of a feature's tokens that are content, words score -log(1 - p) and tags score
    log(p): the positive and negative terms of the log-odds. Rows with a null in these columns are skipped.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_counts = Counter()
        content_counts = Counter()
        for batch in batches:
            for html, start, end in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                for token in filter(_is_scored, tokenize_html(html)):
                    is_content = start <= token.start and token.end <= end
                    # Also count the fallback feature used for pages without article markup.
                    for feature in {_feature(token), _feature_without_article(token)}:
                        total_counts[feature] += token.count
                        content_counts[feature] += token.count * is_content
        if total_counts:
            rows = [
                (*feature, total, content_counts[feature])
                for feature, total in total_counts.items()
            ]
            yield pa.record_batch(
                list(map(list, zip(*rows))),
                ["is_tag", "kind", "zone", "seen", "content"],
            )

    pages_df = (
        labelled_df.select("html", "content_start", "content_end")
        .dropna()
        .withColumn("html", sanitize_text("html"))
    )
    partial_counts_df = pages_df.mapInArrow(
        count_features,
        "is_tag boolean, kind string, zone string, seen long, content long",
    )
    counts = {
        tuple(row[:3]): row[3:]
        for row in partial_counts_df.groupBy("is_tag", "kind", "zone").sum().collect()
    }

    weights = {}
    for (is_tag, kind), prior_rates in _PRIOR_CONTENT_RATES.items():
        for zone, prior_rate in zip(_ZONES, prior_rates):
            total_count, content_count = counts.get((is_tag, kind, zone), (0, 0))
            content_rate = min(
                max(
                    (content_count + prior_rate * _PRIOR_TOKEN_COUNT)
                    / (total_count + _PRIOR_TOKEN_COUNT),
                    _PROBABILITY_EPSILON,
                ),
                1 - _PROBABILITY_EPSILON,
            )
            weights[is_tag, kind, zone] = (
                log(content_rate) if is_tag else -log(1 - content_rate)
            )
    return weights


def extract_main_text(
    pages_df: DataFrame, weights: Weights, *, html: str = "html"
) -> DataFrame:
    """Add ``content``, a struct of each page's main ``text`` and its ``start`` and ``end`` in code points.

    Boilerplate inside the best span, such as ads, is removed. Character references are decoded, and
    blocks and words are joined by a single space. Null pages and pages without content words yield
    empty text with both offsets 0. Ties go to the first span. All rows, including duplicates, and all
    other columns are preserved; an existing ``content`` column is replaced.
    """
    content_type = pa.struct(
        {"text": pa.string(), "start": pa.int64(), "end": pa.int64()}
    )

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_content(page, weights) for page in batch.to_pylist()],
            content_type,
        )

    return pages_df.withColumn(
        "content",
        map_text_batches(
            extract_batch,
            sanitize_text(html),
            "struct<text string, start long, end long>",
        ),
    )


def extract_page_content(html: str, weights: Weights) -> tuple[str, int, int]:
    """Return the text, start offset and end offset of the page's highest-scoring span."""
    tokens = list(filter(_is_scored, tokenize_html(html)))
    content_tokens = tokens[
        max_sum_span(token.count * weights[_feature(token)] for token in tokens)
    ]
    if not content_tokens:
        return "", 0, 0
    return (
        " ".join("".join(token.text for token in content_tokens).split()),
        content_tokens[0].start,
        content_tokens[-1].end,
    )


def max_sum_span(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum contiguous slice (Kadane's algorithm), or an empty one if no sum is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, index + 1)
            best_sum = running_sum
    return best_span


def _feature(token: Token) -> Feature:
    if token.in_article is None:
        return _feature_without_article(token)
    return (
        token.is_tag,
        token.kind,
        "in article" if token.in_article else "beside article",
    )


def _feature_without_article(token: Token) -> Feature:
    return token.is_tag, token.kind, "in bulk" if token.in_bulk else "beside bulk"


def _is_scored(token: Token) -> bool:
    return token.is_tag or not token.is_furniture
