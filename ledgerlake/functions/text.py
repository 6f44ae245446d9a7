"""Text cleaning rules shared by every silver job.

All builders return Spark ``Column`` expressions made of built-in functions,
so they stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a value: the Unicode White_Space set
# (tab to carriage return, space, U+0085, U+00A0, U+1680, U+2000 to U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000) plus the information separators
# U+001C to U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Texts that mean "no value" after stripping (case-sensitive); 'null' and
# 'N/A' are deliberately not in the list.
NULL_TOKENS = ["", "None", "nan", "NaN", "NULL", "<NA>"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding white space (Unicode White_Space and U+001C..U+001F).

    Most values begin and end with a visible ASCII character: those are kept as
    they are, which takes a fraction of the time of trimming."""
    s = _col(c).cast("string")
    first, last = F.ascii(s), F.ascii(F.substring(s, -1, 1))
    bare = (first > 32) & (first < 127) & (last > 32) & (last < 127)
    return F.when(bare, s).otherwise(F.btrim(s, F.lit(WHITESPACE_CHARS)))


def clean(c: Column | str) -> Column:
    """CLEAN: strip, then turn the null tokens into SQL NULL."""
    s = strip(c)
    return F.when(~s.isin(NULL_TOKENS), s)


def clean_lower(c: Column | str) -> Column:
    """lower(CLEAN(x)), used for statuses and e-mail addresses."""
    return F.lower(clean(c))


# Inserted before a letter that follows a character other than a letter or
# a space, so that initcap (which starts a word only after a space) starts a
# word there too; removed again afterwards. U+E000 is a private-use character.
_WORD_MARK = "\ue000 "


def title(c: Column | str) -> Column:
    """TITLE: upper-case the first character of every run of letters and
    lower-case the rest; other characters are unchanged.

    Built from ``regexp_replace``, ``initcap`` and ``replace`` so the rule
    stays inside whole-stage code generation: every letter run that follows
    a non-letter other than a space gets a word mark, ``initcap`` then
    capitalises each word, and the marks are removed."""
    c = _col(c)
    marked = F.regexp_replace(c, r"([^\p{L} ])(?=\p{L})", "$1" + _WORD_MARK)
    return F.replace(F.initcap(marked), F.lit(_WORD_MARK), F.lit(""))


def clean_title(c: Column | str) -> Column:
    """TITLE(CLEAN(x)), used for customer names, cities and tiers."""
    return title(clean(c))


def yes_no(c: Column | str) -> Column:
    """True for YES, false for NO (any case, after CLEAN), null otherwise."""
    u = F.upper(clean(c))
    return F.when(u == "YES", F.lit(True)).when(u == "NO", F.lit(False))
