"""Word count over document text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_ws

# The English function-word list of the NLTK corpus (179 words, in its own
# order), followed by the empty string and the em dash.
STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're", "you've", "you'll",
    "you'd", "your", "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "she's",
    "her", "hers", "herself", "it", "it's", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "that'll", "these", "those", "am",
    "is", "are", "was", "were", "be", "been", "being", "have", "has", "had", "having", "do", "does",
    "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all", "any",
    "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not", "only", "own",
    "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "don't", "should",
    "should've", "now", "d", "ll", "m", "o", "re", "ve", "y", "ain", "aren", "aren't", "couldn",
    "couldn't", "didn", "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't", "haven",
    "haven't", "isn", "isn't", "ma", "mightn", "mightn't", "mustn", "mustn't", "needn", "needn't",
    "shan", "shan't", "shouldn", "shouldn't", "wasn", "wasn't", "weren", "weren't", "won", "won't",
    "wouldn", "wouldn't", "—", "",
]


def words(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per piece: text split into lines at newlines, each line at
    every single space (runs of spaces give empty pieces), each piece
    stripped of surrounding white space and lower-cased.  Splitting at
    line breaks and spaces in one pass gives the same pieces as the two
    steps."""
    pieces = lines.select(F.explode(F.split(F.col(text_col), "\r\n|\r|\n| ", -1)).alias("p"))
    return pieces.select(F.lower(strip_ws("p")).alias("word"))


def word_count(docs: DataFrame, stop_words: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """Occurrences of every word not in ``stop_words``; the stop list is a
    literal set tested in the scan, and the count combines map-side."""
    stop = STOP_WORDS if stop_words is None else stop_words
    w = words(docs.where(F.col(text_col).isNotNull()), text_col)
    if stop:
        w = w.where(~F.col("word").isin(*stop))
    return w.groupBy("word").agg(F.count(F.lit(1)).cast("long").alias("count"))


def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# DuckDB statement of the same count, used to check the Spark result.
WORD_COUNT_SQL = f"""
WITH lines AS (SELECT unnest(string_split_regex(text, '\\r\\n|\\r|\\n')) AS line FROM documents
               WHERE text IS NOT NULL),
pieces AS (SELECT unnest(string_split(line, ' ')) AS p FROM lines),
w AS (SELECT lower(regexp_replace(p, '^[\\s\\p{{Z}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+$', '', 'g'))
             AS word FROM pieces)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM w WHERE word NOT IN ({_sql_list(STOP_WORDS)}) GROUP BY word
"""
