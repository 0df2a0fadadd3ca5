"""Text expressions: byte decoding, white-space stripping, tokenising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters, as Python's str.strip() removes them: the Unicode
# White_Space characters plus the four ASCII information separators (U+001C-U+001F).
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                     "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                     "\u2028\u2029\u202f\u205f\u3000")


def utf8_text(col) -> Column:
    """Bytes read as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def strip_ws(col) -> Column:
    """Remove white space from both ends (Unicode-aware; ``trim`` alone removes
    spaces only). A character-set trim, no regular expression."""
    col = F.col(col) if isinstance(col, str) else col
    return F.btrim(col, F.lit(WHITE_SPACE_CHARS))


def space_tokens(col) -> Column:
    """Cut text at every single U+0020 space.

    Adjacent spaces and spaces at either end give empty tokens, an empty text
    gives one empty token, and tabs or newlines stay inside tokens.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.split(col, " ", -1)
