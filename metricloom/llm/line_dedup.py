"""Removal of boilerplate lines that appear on many different sites, using only built-in Spark functions.

Boilerplate is detected by distinct site count rather than raw frequency, since one site may repeat its own lines
any number of times. Each line gets a HyperLogLog sketch of its sites, built per task and merged by Spark, so even
a very common line takes only a few hundred bytes. Exact counts are computed only for lines whose estimate is too
close to the threshold to be reliable. Documents are shuffled at most once, and the text of individual lines is
never shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    crc32,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    min_by,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from metricloom.llm.tables import row_key, checkpoint_to_storage
from metricloom.operators.skew import lookup

LINE_KEY = ["line_hash", "line_crc"]
WHITE_SPACE = " \t\x0b\x0c\r"
# Estimates within this many standard errors of the threshold are replaced by exact counts.
STANDARD_ERRORS = 6
# A text with more than this fraction of its bytes in frequent lines is treated as a syndicated article.
SYNDICATED_SHARE = 0.5


def hash_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row per non-blank line, with its document `key`, `site`, `line_no` and a 96-bit fingerprint.

    Lines are split on line feeds and trimmed of whitespace before hashing. `line_bytes` and `text_bytes` are the
    sizes of the line and of the full text.
    """

    def fingerprint(line: Column) -> Column:
        hashes = xxhash64(line).alias("line_hash"), crc32(line).alias("line_crc")
        return when(line != "", struct(*hashes, octet_length(line).alias("line_bytes")))

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE))
    )
    site_hash = when(col(site_col).isNotNull(), xxhash64(site_col))
    # Hash before exploding. Otherwise the generated code would rehash the full text for every line.
    hashed = docs.select(
        row_key(docs),
        site_hash,
        octet_length("text"),
        transform(trimmed_lines, fingerprint),
    )
    doc_cols = ["key", "site", "text_bytes"]
    exploded = hashed.toDF(*doc_cols, "lines").select(
        *doc_cols, posexplode_outer("lines").alias("line_no", "line")
    )
    return exploded.filter("line IS NOT NULL").select(*doc_cols, "line_no", "line.*")


def frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return the hashes of `lines` found on at least `min_sites` sites, with `n_sites` and whether it is `exact`."""
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = math.floor(STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    line_sites = lines.filter("site IS NOT NULL").select(*LINE_KEY, "site")
    sketches = line_sites.groupBy(*LINE_KEY).agg(
        hll_sketch_agg("site", sketch_bits).alias("sites")
    )
    estimates = sketches.select(
        *LINE_KEY, hll_sketch_estimate("sites").alias("n_sites")
    )
    candidates = checkpoint_to_storage(
        estimates.filter(col("n_sites") >= min_sites - margin), "line-estimates"
    )
    above_margin = col("n_sites") > min_sites + margin
    borderline = lookup(
        line_sites,
        candidates.filter(~above_margin).select(*LINE_KEY),
        LINE_KEY,
        "left_semi",
    )
    exact_counts = borderline.groupBy(*LINE_KEY).agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(col("n_sites") >= min_sites).withColumn(
        "exact", lit(True)
    )
    return (
        candidates.filter(above_margin)
        .withColumn("exact", lit(False))
        .unionByName(confirmed)
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    sketch_bits: int = 10,
    keep_originals: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` sites, and add their count per row as `removed_lines`.

    All rows and other columns are preserved; an existing `removed_lines` column is overwritten. Blank lines are kept,
    a null text stays null, and a text containing only boilerplate becomes empty. Null sites are not counted, but
    their documents are still cleaned. Duplicate rows do not affect site counts and are cleaned identically. Ids may
    be null or duplicated.

    A syndicated article consists of frequent lines, so every copy of it would be removed. With `keep_originals`,
    each such line is kept in one of the texts that consist mostly of frequent lines, chosen by smallest id (nulls
    last) and then smallest hash. It is removed from all other texts.
    """
    lines = checkpoint_to_storage(hash_lines(docs, site_col), "line-hashes")
    boilerplate = checkpoint_to_storage(
        frequent_lines(lines, min_sites, sketch_bits).select(*LINE_KEY), "boilerplate"
    )
    matches = lookup(lines.drop("site"), boilerplate, LINE_KEY, "left_semi")
    if keep_originals:
        matches = _exclude_originals(
            checkpoint_to_storage(matches.distinct(), "boilerplate-hits")
        )
    removals = matches.groupBy("key").agg(collect_set("line_no").alias("cut"))

    keyed_docs = docs.select(row_key(docs).alias("key"), struct("*").alias("doc"))
    joined = lookup(keyed_docs, removals.hint("shuffle_hash"), ["key"], "left")
    text, line_nos = col("doc.text"), col("cut")
    cleaned = col("doc").withField(
        "text", when(line_nos.isNull(), text).otherwise(_remove_lines(text, line_nos))
    )
    with_count = cleaned.withField(
        "removed_lines", coalesce(array_size(line_nos), lit(0)).cast("long")
    )
    return joined.select(with_count.alias("doc")).select("doc.*")


def _exclude_originals(matches: DataFrame) -> DataFrame:
    """Exclude each line's matches in the first syndicated article that contains it. `matches` must be distinct."""
    ratios = matches.groupBy("key").agg(
        (F.sum("line_bytes") / F.max("text_bytes")).alias("share")
    )
    syndicated = lookup(
        matches,
        ratios.filter(col("share") > SYNDICATED_SHARE).select("key"),
        ["key"],
        "left_semi",
    )
    first_key = min_by("key", struct(isnull("key.doc_id"), "key"))
    return lookup(
        matches,
        syndicated.groupBy(*LINE_KEY).agg(first_key.alias("key")),
        [*LINE_KEY, "key"],
        "left_anti",
    )


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # The one-element array makes Spark split the text once, even if a later filter inlines this expression.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
