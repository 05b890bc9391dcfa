"""Text handling for Tagalog, Taglish and English social posts.

Every function here returns a Spark ``Column`` built from built-in SQL
functions, so the work stays inside the JVM and whole-stage code generation;
no Python runs per row.  The same rules are also available as SQL text
(``normalize_sql`` / ``tokens_sql``) so that a stored MLlib pipeline can carry
them in a ``SQLTransformer`` and score raw text with its own preprocessing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Web links: a scheme or "www." up to the next white space.
URL_PATTERN = r"(?:https?://|www\.)\S+"
# E-mail addresses and @mentions: any white-space-delimited word holding "@".
MENTION_PATTERN = r"(?:^|\s)\S*@\S+"
# A letter repeated four or more times ("grabeeee"); cut to three so that
# words with a genuine double letter ("maaari") survive.
STRETCH_PATTERN = r"(\p{L})\1{3,}"
STRETCH_REPLACEMENT = "$1$1$1"
# A word: starts with a letter or digit, may carry combining marks, and may be
# joined by inner hyphens or apostrophes (araw-araw, ako'y).
TOKEN_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*(?:['-][\p{L}\p{N}][\p{L}\p{M}\p{N}]*)*"
# A hashtag body: letters, decimal digits or underscores after '#'.
HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"

# Function words removed before counting terms.
STOP_WORDS = ("ang", "ng", "sa", "na", "ay", "mga", "si", "ni", "po",
              "the", "and", "is", "to", "of", "not", "hindi")
# Negators are kept even when listed as stop words: "hindi maganda" is "not good".
KEEP_WORDS = ("hindi", "di", "wala", "walang", "huwag", "no", "not", "nor", "never")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(text) -> Column:
    """Lowercase, plain apostrophes, no links/mentions/e-mails, stretched
    letters cut to three, white space collapsed and trimmed.  Null stays null.
    Idempotent: normalising twice equals normalising once."""
    c = F.lower(_col(text))
    c = F.translate(c, "’", "'")
    c = F.regexp_replace(c, URL_PATTERN, " ")
    c = F.regexp_replace(c, MENTION_PATTERN, " ")
    c = F.regexp_replace(c, STRETCH_PATTERN, STRETCH_REPLACEMENT)
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def tokens_of_normalized(norm_text) -> Column:
    """All word matches, left to right, of already-normalised text; null gives []."""
    found = F.regexp_extract_all(_col(norm_text), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def tokenize(text) -> Column:
    """Tokens of raw text: ``normalize`` followed by word matching."""
    return tokens_of_normalized(normalize(text))


def content_key(tokens) -> Column:
    """Tokens joined by single spaces: equal for copies that differ only in
    case, links, mentions, stretching, punctuation or spacing."""
    return F.array_join(_col(tokens), " ")


def content_tokens(content) -> Column:
    """Inverse of ``content_key``: tokens never contain spaces."""
    c = _col(content)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def remove_stopwords(tokens, stop_words=STOP_WORDS, keep_words=KEEP_WORDS) -> Column:
    """Drop stop words, keeping order, repeats and every word of ``keep_words``."""
    stop = [w for w in stop_words if w not in set(keep_words)]
    if not stop:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(*stop))


def worked_out_once(value, body) -> Column:
    """``body(value)``, with ``value`` worked out once per row however often ``body`` uses it.
    Spark works out a column again at each use within a function over arrays."""
    return F.transform(F.array(_col(value)), body)[0]


def ngrams(tokens, n_max: int = 2) -> Column:
    """The tokens followed by every run of 2..n_max adjacent tokens joined by
    one space, in order, repeats kept."""
    def with_grams(t):
        def grams_of(n: int) -> Column:
            # The gram ending at 0-based position i starts at 1-based i - n + 2.
            def ending_at(x, i):
                return F.when(i >= n - 1, F.array_join(F.slice(t, i - n + 2, F.lit(n)), " "))
            return F.filter(F.transform(t, ending_at), lambda g: g.isNotNull())

        return F.concat(t, *[grams_of(n) for n in range(2, n_max + 1)])

    return worked_out_once(tokens, with_grams) if n_max > 1 else _col(tokens)


def hashtags(text) -> Column:
    """Distinct lowercased hashtags of a text, without '#'."""
    found = F.regexp_extract_all(F.lower(_col(text)), F.lit(HASHTAG_PATTERN), 1)
    return F.array_distinct(F.coalesce(found, F.array().cast("array<string>")))


def code_points(text) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(_col(text))


def _sql_str(s: str) -> str:
    if "'" in s:
        return '"' + s + '"'
    return "r'" + s + "'"


def normalize_sql(column: str) -> str:
    """``normalize`` as Spark SQL text over the named column."""
    c = f"lower(`{column}`)"
    c = f"translate({c}, '’', \"'\")"
    c = f"regexp_replace({c}, {_sql_str(URL_PATTERN)}, ' ')"
    c = f"regexp_replace({c}, {_sql_str(MENTION_PATTERN)}, ' ')"
    c = f"regexp_replace({c}, {_sql_str(STRETCH_PATTERN)}, '$1$1$1')"
    return f"trim(regexp_replace({c}, r'\\s+', ' '))"


def tokens_sql(column: str) -> str:
    """``tokenize`` as Spark SQL text over the named column."""
    pattern = 'r"' + TOKEN_PATTERN + '"'
    return (f"coalesce(regexp_extract_all({normalize_sql(column)}, {pattern}, 0), "
            f"cast(array() as array<string>))")


def where_worked_out(df: DataFrame, condition) -> DataFrame:
    """``df.where(condition)`` for a condition on columns that take long to work out.  Spark moves a
    plain filter below these columns and works them out once for it and again for the result;
    it does not move one on an exploded value."""
    return (df.select("*", F.explode_outer(F.array(condition)).alias("_holds"))
            .where("_holds").drop("_holds"))


def explode_items(df: DataFrame, keep, arr, name: str) -> DataFrame:
    """``df.select(*keep, explode(arr) AS name)`` without evaluating ``arr``
    twice.  From a plain ``explode`` Spark infers a ``size(arr) > 0`` filter
    and runs it as a separate operator (pushed as far down as it goes), so
    an expensive array such as regex tokens would be computed twice, and
    before any repartitioning.  ``explode_outer`` gets no inferred filter;
    the single null it yields for an empty or null array is dropped here."""
    return (df.select(*keep, F.explode_outer(_col(arr)).alias(name))
            .where(F.col(name).isNotNull()))
