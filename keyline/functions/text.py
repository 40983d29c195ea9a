"""Column expressions for sentence splitting, word tokens and stop words.

Everything here is a plain ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation and never leaves
the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's default English stop-word list (StopWordsRemover, "english"),
# 181 lower-case words in the order of its resource file.
STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some",
    "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's",
    "we're", "they're", "i've", "we've", "you've", "they've", "isn't",
    "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't",
    "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's",
    "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# Abbreviations whose dot never ends a sentence.
ABBREVIATIONS = ("mr", "mrs", "ms", "dr", "prof", "corp", "ltd", "inc", "vs")

# Sentence rules. They avoid look-around and word boundaries so that Java's
# regex engine and RE2 read them alike.
PROTECT_ABBREVIATIONS = r"(?i)(^|[ \t\r\n(])(" + "|".join(ABBREVIATIONS) + r")\."
GLUED_BREAK = r"([a-z0-9][.!?][\"')]?)([A-Z])"
SPACED_BREAK = r"([.!?][\"')]*)[ \t]+"
LINE_BREAKS = r" *[\r\n]+ *"
PLACEHOLDER = "\u0001"

# A word token: a maximal run of ASCII letters, digits and underscore.
WORD_PATTERN = r"[a-z0-9_]+"
# The same for any script: letters with their combining marks, decimal digits, underscore.
UNICODE_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+"


def sentence_array(text: Column | str) -> Column:
    """Split raw text into its lower-cased, space-trimmed, non-empty sentences.

    The rules run on the text as written (the glued-sentence rule needs
    capitals), then the text is lower-cased and cut at runs of CR/LF. Only
    U+0020 is trimmed, so a piece holding just a tab stays a (wordless)
    sentence. NULL text gives NULL, which explodes to no rows.
    """
    t = F.regexp_replace(text, PROTECT_ABBREVIATIONS, "$1$2" + PLACEHOLDER)
    t = F.regexp_replace(t, GLUED_BREAK, "$1\n$2")
    t = F.regexp_replace(t, SPACED_BREAK, "$1\n")
    t = F.replace(t, F.lit(PLACEHOLDER), F.lit("."))
    pieces = F.split(F.trim(F.lower(t)), LINE_BREAKS)
    return F.array_remove(pieces, "")


def word_tokens(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Lower-case word tokens of a string, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def lower_word_tokens(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Word tokens of a string that is already lower-case."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def is_stop_word(word: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """True for a word of the stop list (a hashed set lookup)."""
    return word.isin(*stop_words) if stop_words else F.lit(False)


def without_stop_words(words: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """The words of an array that are not stop words, order and repeats kept."""
    return F.filter(words, lambda w: ~is_stop_word(w, stop_words))


@dataclass(frozen=True)
class WordRules:
    """What a word is, and which words say nothing about a sentence.

    ``stop_words`` is one list, or a list for each value of the column ``lang``. Rows
    of another value then keep all their words.
    """

    pattern: str = WORD_PATTERN
    stop_words: Sequence[str] | Mapping[str, Sequence[str]] = STOP_WORDS
    lang: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """Columns that the rules read beside the text."""
        return () if self.lang is None else (self.lang,)

    def is_stop_word(self, word: Column) -> Column:
        if self.lang is None:
            return is_stop_word(word, self.stop_words)
        listed = F.lit(False)
        for lang, words in self.stop_words.items():
            listed = F.when(F.col(self.lang) == lang, is_stop_word(word, words)).otherwise(listed)
        return listed


ENGLISH = WordRules()


def sql_string_list(values) -> str:
    """Render strings as a SQL list literal body: 'a', 'b', ..."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
