"""Drop lines that too many pages of a site share.

A line is boilerplate on a site if the pages that contain it are more than a
given share of the site's pages. On a small site a high share may be chance, so
the share can be asked to hold with a margin of error: the lower end of the
Wilson interval has to exceed it. Lines are counted once a page, blank lines
never. Pages of one text count as one page, so that copies of an article do not
make its own lines boilerplate. At most (lines on a page) / (share) different lines can exceed the share,
so a site's boilerplate is a short list, whatever the site's size, and joins the
pages as one row per site: pages are neither cut up nor gathered by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import store

SITE_LINES_SQL = """
WITH pages AS (SELECT doc_id, coalesce(source, '') AS site, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
texts AS (SELECT DISTINCT site, lines FROM pages),
sizes AS (SELECT site, count(*) AS pages FROM texts GROUP BY site),
shared AS (
    SELECT site, line, count(*) AS n
    FROM (SELECT site, unnest(list_distinct(list_transform(lines, lambda x: trim(x)))) AS line FROM texts)
    WHERE line <> '' GROUP BY site, line),
boilerplate AS (
    SELECT site, list(line) AS dropped FROM shared JOIN sizes USING (site)
    WHERE n >= 3 AND n > 0.01 * pages GROUP BY site),
kept AS (
    SELECT doc_id, site, lines, list_filter(lines, lambda x: NOT list_contains(coalesce(dropped, []), trim(x))) AS rest
    FROM pages LEFT JOIN boilerplate USING (site))
SELECT doc_id, site, coalesce(array_to_string(rest, chr(10)), '') AS text, len(lines) AS n_lines,
       len(lines) - len(rest) AS n_dropped
FROM kept
"""


def mark(line: Column) -> Column:
    """A line's digest, blanks at its ends aside."""
    return F.md5(F.trim(line).cast("binary"))


def surely_at_least(n: Column, pages: Column, margin: float) -> Column:
    """Lower end of the Wilson interval of the share ``n / pages``, ``margin`` standard errors wide; the share itself for 0."""
    share, spare = n / pages, margin * margin / pages
    return (share + spare / 2 - margin * F.sqrt(share * (1 - share) / pages + spare / pages / 4)) / (1 + spare)


# Tags that begin or end a line of a page, and what is never shown.
BLOCK_TAGS = ("(?i)</?(address|article|aside|blockquote|body|br|button|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head|header"
              r"|hr|html|li|main|nav|ol|option|p|pre|section|select|table|tbody|td|tfoot|th|thead|title|tr|ul)\b[^>]*>")
UNSEEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"


def page_lines(html: str) -> Column:
    """The text of a page with one line per block, without markup and blank lines."""
    text = F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), UNSEEN, " "), r"\s+", " ")
    text = F.regexp_replace(F.regexp_replace(text, BLOCK_TAGS, "\n"), "<[^>]*>", "")
    return F.btrim(F.regexp_replace(text, r" *\n[ \n]*", "\n"), F.lit(" \n"))


def drop_site_boilerplate(pages: DataFrame, site: str, share: float = 0.01, least_pages: int = 3,
                          key: str = "doc_id", margin: float = 0.0) -> DataFrame:
    """One row per page: its key, ``site``, the ``text`` that is left, ``n_lines`` and ``n_dropped``.

    A line goes if it is on at least ``least_pages`` pages of different text of
    the site and, with a ``margin`` of standard errors, on more than ``share`` of them. A NULL text has one empty line; pages without a
    site form one site with the empty name.
    """
    pages = pages.select(F.col(key), F.coalesce(site, F.lit("")).alias("site"), F.coalesce("text", F.lit("")).alias("text"))
    split = F.split("text", "\n", -1).alias("lines")
    lines = F.array_distinct(F.transform(F.filter("lines", lambda line: F.trim(line) != ""), mark))
    # The empty line stands for the page itself: its count is the site's size.
    counts = store(pages.select("site", "text").distinct().select("site", split)
                   .select("site", F.explode(F.array_append(lines, F.lit(""))).alias("line"))
                   .groupBy("site", "line").agg(F.count("*").alias("n")).where((F.col("n") >= least_pages) | (F.col("line") == "")),
                   "site-lines")
    sizes = counts.where("line = ''").select("site", F.col("n").alias("pages"))
    boilerplate = store(counts.where("line <> ''").join(sizes, "site").where(surely_at_least(F.col("n"), F.col("pages"), margin) > share)
                        .groupBy("site").agg(F.collect_list("line").alias("dropped")), "site-boilerplate")
    pages = pages.select(key, "site", split)
    rest = F.filter("lines", lambda line: ~F.array_contains(F.coalesce("dropped", F.array().cast("array<string>")), mark(line)))
    return pages.join(boilerplate, "site", "left").withColumn("rest", rest).select(
        key, "site", F.array_join("rest", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("rest")).cast("long").alias("n_dropped"))
