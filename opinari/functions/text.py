"""Text normalisation for the sentiment classifier, as native Spark expressions.

The same cleaning is available in three forms that always agree:

* :func:`clean_text` – a :class:`~pyspark.sql.Column` expression for ad-hoc use;
* :func:`clean_text_sql` – the same expression as SQL text, which the saved
  model embeds in a ``SQLTransformer`` so that a loaded model scores raw text
  without any project code on the path;
* :func:`text_stages` – the cleaning, tokenizing and stop-word stages of the
  model, used both for training and for the per-text reports.

Everything stays inside the JVM: no Python UDF touches a row.
"""

from __future__ import annotations

import glob
import os
import zipfile

import pyspark
from pyspark import SparkContext
from pyspark.ml import Transformer
from pyspark.ml.feature import RegexTokenizer, SQLTransformer, StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters a word may contain: ASCII a-z plus the Spanish accented letters.
# Every other character (digits, punctuation, emoji, other alphabets) splits words.
SPANISH_LETTERS = "a-záéíóúñü"

# A URL is "http" followed by one or more non-whitespace characters. The class
# below is the whitespace set of Python's ``\s`` written for Java regex:
# U+0009-U+000D, U+001C-U+0020, U+0085 and every Unicode space separator.
URL_PATTERN = r"http[^\t-\r\x1c-\x20\x85\p{Z}]+"

# Spanish stop words. The list is Spark's bundled Spanish list with these
# differences: the forms below are removed ...
_STOPWORDS_DROPPED = (
    "sentid sentida sentidas sentido sentidos siente sintiendo vosostras vosostros"
)
# ... and these are added. The result has 310 words and keeps the negators
# "no", "ni", "nada" and "sin", so "no bueno" scores like "bueno".
_STOPWORDS_ADDED = "ser si sido siendo vosotras vosotros"


def _bundled_stop_words(language: str) -> list[str]:
    """Spark's bundled stop list: from the running JVM, else from the MLlib jar."""
    if SparkContext._active_spark_context is not None:
        return list(StopWordsRemover.loadDefaultStopWords(language))
    homes = [os.path.join(os.path.dirname(pyspark.__file__), "jars")]
    if os.environ.get("SPARK_HOME"):
        homes.append(os.path.join(os.environ["SPARK_HOME"], "jars"))
    for home in homes:
        for jar in sorted(glob.glob(os.path.join(home, "spark-mllib_*.jar"))):
            with zipfile.ZipFile(jar) as z:
                data = z.read(f"org/apache/spark/ml/feature/stopwords/{language}.txt")
            return data.decode("utf-8").split()
    raise RuntimeError("Spark's MLlib jar was not found; start a SparkSession first")


def spanish_stop_words() -> list[str]:
    """The default 310-word Spanish stop list, sorted."""
    bundled = _bundled_stop_words("spanish")
    dropped = set(_STOPWORDS_DROPPED.split())
    words = {w for w in bundled if w not in dropped} | set(_STOPWORDS_ADDED.split())
    return sorted(words)


def _non_letters(letters: str) -> str:
    return f"[^{letters}]+"


def clean_text(text: Column | str, letters: str = SPANISH_LETTERS) -> Column:
    """Normalise text: null to "", lower-case, URLs and non-letters to spaces, trimmed.

    Runs of any character outside ``letters`` (whitespace included) collapse to
    one space, so the result never holds two spaces in a row and is never null.
    """
    c = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(F.coalesce(c, F.lit("")))
    no_urls = F.regexp_replace(lowered, URL_PATTERN, " ")
    return F.trim(F.regexp_replace(no_urls, _non_letters(letters), " "))


def _raw_sql_literal(pattern: str) -> str:
    if "'" in pattern:
        raise ValueError("pattern may not contain a single quote")
    return f"r'{pattern}'"


def clean_text_sql(text_col: str = "text", letters: str = SPANISH_LETTERS) -> str:
    """SQL text of :func:`clean_text` over column ``text_col``."""
    return (
        "trim(regexp_replace(regexp_replace(lower(coalesce(`{c}`, '')), {url}, ' '), "
        "{other}, ' '))"
    ).format(c=text_col, url=_raw_sql_literal(URL_PATTERN),
             other=_raw_sql_literal(_non_letters(letters)))


def tokenize(clean: Column | str) -> Column:
    """Whitespace tokens of already-cleaned text; empty pieces are dropped."""
    c = F.col(clean) if isinstance(clean, str) else clean
    return F.array_remove(F.split(F.lower(c), r"\s+"), "")


def text_stages(text_col: str = "text", letters: str = SPANISH_LETTERS,
                stop_words: list[str] | None = None) -> list[Transformer]:
    """Cleaning, tokenizing and stop-word removal as built-in ML stages.

    Output columns: ``clean_text``, ``tokens`` and ``terms``.
    """
    words = spanish_stop_words() if stop_words is None else list(stop_words)
    cleaner = SQLTransformer(
        statement=f"SELECT *, {clean_text_sql(text_col, letters)} AS clean_text FROM __THIS__")
    tokenizer = RegexTokenizer(inputCol="clean_text", outputCol="tokens", pattern=r"\s+",
                               gaps=True, minTokenLength=1, toLowercase=True)
    remover = StopWordsRemover(inputCol="tokens", outputCol="terms", stopWords=words,
                               caseSensitive=False, locale="en_US")
    return [cleaner, tokenizer, remover]
