"""Text normalisation of commentary and page cells."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Strings made only of ASCII and precomposed Hangul syllables are already in
# NFC; only other strings go through the (slower, reflective) normaliser.
_MAY_CHANGE_UNDER_NFC = r"[^\x{00}-\x{7F}\x{AC00}-\x{D7A3}]"
_WHITE_SPACE_RUN = r"(?U)\s+"


def nfc(col: Column) -> Column:
    """Unicode NFC composition, done by ICU inside the JVM."""
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), col, F.lit(False))
    return F.when(col.rlike(_MAY_CHANGE_UNDER_NFC), composed).otherwise(col)


def clean_text(col: Column) -> Column:
    """NFC-normalise, turn every run of Unicode white space into one space, strip the ends."""
    return F.trim(F.regexp_replace(nfc(col), _WHITE_SPACE_RUN, " "))


def collapse_space(col: Column) -> Column:
    """White-space cleaning without normalisation."""
    return F.trim(F.regexp_replace(col, _WHITE_SPACE_RUN, " "))
