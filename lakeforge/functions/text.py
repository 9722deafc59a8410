"""String expressions: strict concatenation, prompt templates, tokens and URLs."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters and decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"

_SLOT = re.compile(r"\{(\d+)\}")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_strict(*parts) -> Column:
    """Concatenate; NULL when any part is NULL (``a || b``)."""
    return F.concat(*[_col(p) for p in parts])


def fill_template(template: str, values: Sequence) -> Column:
    """Replace numbered slots ``{0}``, ``{1}``, ... with column values, as is.

    The result is NULL when any slot's value is NULL, never the text 'null'.
    """
    pieces: list[Column] = []
    pos = 0
    for match in _SLOT.finditer(template):
        if match.start() > pos:
            pieces.append(F.lit(template[pos : match.start()]))
        pieces.append(_col(values[int(match.group(1))]).cast("string"))
        pos = match.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces) if pieces else F.lit("")


def terms(c) -> Column:
    """The terms of a text: lower-cased runs of letters and digits, in order.

    Letters are lower-cased one by one. The two whose lower case would depend on
    their surroundings or become two characters are mapped beforehand.
    """
    return F.regexp_extract_all(F.lower(F.translate(_col(c), "İΣ", "iσ")), F.lit(TERM_PATTERN), 0)


def word_stems(c) -> Column:
    """The distinct words of a text without common endings, so that 'refunds' and 'refunded' agree.

    Terms with digits are no words. An ending is cut only if three letters are left.
    """
    words = F.filter(terms(c), lambda w: ~w.rlike(r"\p{Nd}"))
    return F.array_distinct(F.transform(words, lambda w: F.regexp_replace(w, "^(.{3,}?)(?:ing|ed|es|s|e)$", "$1")))


def file_url(root: str, relative_path) -> Column:
    """A plain URI for a staged file: root, '/', relative path."""
    return F.concat(F.lit(root.rstrip("/")), F.lit("/"), _col(relative_path))


def strip_whitespace(c) -> Column:
    """Trim all leading and trailing white space, not only blanks."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
