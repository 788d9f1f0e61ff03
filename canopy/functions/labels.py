"""Column expressions for label text.

All of these are built-in Spark expressions (regex, JSON, array functions),
so they stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of non-white-space characters.  (?U) makes \S
# Unicode-aware, so tabs and no-break spaces separate tokens too.
TOKEN_PATTERN = r"(?U)\S+"

# Separator between sorted tokens in a label combination.
COMBO_SEPARATOR = " | "

# Primary label of a row without tokens.
UNKNOWN_LABEL = "unknown"

# A list literal whose items are quoted strings (single or double quotes) or
# numbers, e.g. ["rust"], ['scab', 'complex'], [1, 2.5].
# Possessive repeats keep the matcher from recursing, however long the text is.
_ITEM = r"""(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'|[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)"""
LIST_LITERAL_PATTERN = r"^\[\s*(?:" + _ITEM + r"(?:\s*,\s*" + _ITEM + r")*+)?\s*\]$"



def trim_space(text: Column) -> Column:
    """Text without leading or trailing Unicode white space."""
    return F.regexp_replace(text, r"^(?U)\s+|(?U)\s+$", "")


def empty_strings() -> Column:
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def tokens(labels: Column) -> Column:
    """Tokens of the label text in order; null or blank gives []."""
    return F.coalesce(F.regexp_extract_all(labels, F.lit(TOKEN_PATTERN), 0), empty_strings())


def label_combo(label_list: Column) -> Column:
    """Tokens sorted by code point and joined with `` | ``."""
    return F.array_join(F.array_sort(label_list), COMBO_SEPARATOR)


def primary_label(label_list: Column) -> Column:
    """First token before sorting, else ``unknown``."""
    return F.coalesce(F.get(label_list, 0), F.lit(UNKNOWN_LABEL))


def label_fields(labels: Column) -> list[Column]:
    """The derived fields of a labels column, as named columns."""
    lst = tokens(labels)
    return [
        lst.alias("label_list"),
        F.size(lst).cast("int").alias("num_labels"),
        label_combo(lst).alias("label_combo"),
        primary_label(lst).alias("primary_label"),
        (F.size(lst) > 1).alias("is_multilabel"),
    ]


def _item_text(item: Column) -> Column:
    """Text of one list item: a quoted one is read as a JSON string, escapes
    included; where that fails, backslashes are dropped."""
    inner = F.substring(item, F.lit(2), F.length(item) - 2)
    as_json = F.when(item.startswith('"'), inner).otherwise(F.replace(F.replace(inner, F.lit("\\'"), F.lit("'")), F.lit('"'), F.lit('\\"')))
    read = F.from_json(F.concat(F.lit('["'), as_json, F.lit('"]')), "array<string>")
    return F.when(item.startswith('"') | item.startswith("'"),
                  F.coalesce(F.get(read, 0), F.regexp_replace(inner, r"\\(.)", "$1"))).otherwise(item)


def normalize_labels(labels: Column) -> Column:
    """Label text that may be plain, JSON or a Python-style list, as an array.

    The trimmed text is read as a list literal when it is one (items quoted
    with single or double quotes, or numbers); otherwise it is split into
    white-space tokens.  Null or empty text gives [].
    """
    trimmed = trim_space(labels)
    is_literal = trimmed.rlike(LIST_LITERAL_PATTERN)
    # The text is a well-formed literal, so scanning it for items finds each
    # item once: a quoted item loses its quotes and backslash escapes, a
    # number keeps its text exactly as written.
    items = F.regexp_extract_all(trimmed, F.lit(_ITEM), 0)
    values = F.transform(items, _item_text)
    return (F.when(labels.isNull(), empty_strings())
            .when(is_literal, values)
            .otherwise(tokens(trimmed)))


def multi_hot(label_list: Column, classes: list[str]) -> list[Column]:
    """One float 0/1 column ``y_<class>`` per class, in vocabulary order."""
    return [F.array_contains(label_list, c).cast("float").alias(f"y_{c}") for c in classes]


def target_from_list(label_list: Column, classes: list[str]) -> Column:
    """Class target vector (array<float>) from a token list."""
    return F.array(*[F.array_contains(label_list, c).cast("float") for c in classes])


def y_columns(classes: list[str]) -> list[str]:
    return [f"y_{c}" for c in classes]


def target_vector(df_columns: list[str], classes: list[str], per_class: bool = False) -> Column:
    """A row's class target chosen by which columns exist.

    All ``y_<class>`` columns present: their values.  Else a ``label_list``
    column, else the ``labels`` text read as :func:`normalize_labels` reads
    it, else zeros.  With ``per_class`` the choice is made for each class:
    its ``y_<class>`` column when present, otherwise the list.
    """
    ys = y_columns(classes)
    if per_class and any(y in df_columns for y in ys) and not all(y in df_columns for y in ys):
        fallback = target_vector([c for c in df_columns if c not in ys], classes)
        return F.array(*[F.col(y).cast("float") if y in df_columns else F.get(fallback, i)
                         for i, y in enumerate(ys)])
    if all(y in df_columns for y in ys):
        return F.array(*[F.col(y).cast("float") for y in ys])
    if "label_list" in df_columns:
        return target_from_list(F.coalesce(F.col("label_list"), empty_strings()), classes)
    if "labels" in df_columns:
        return target_from_list(normalize_labels(F.col("labels")), classes)
    return F.array(*[F.lit(0.0).cast("float") for _ in classes])


def resolve_label_fields(df_columns: list[str]) -> list[Column]:
    """label_list, primary_label and is_multilabel from whichever columns exist.

    The choice follows which columns the table has, not which values are
    null; a blank ``primary_label`` value is the one per-row fallback.
    """
    if "label_list" in df_columns:
        lst = F.coalesce(F.col("label_list"), empty_strings())
    elif "labels" in df_columns:
        lst = normalize_labels(F.col("labels"))
    else:
        lst = empty_strings()
    first = primary_label(lst)
    if "primary_label" in df_columns:
        given = F.trim(F.col("primary_label").cast("string"))
        prim = F.when(F.length(given) > 0, given).otherwise(first)
    else:
        prim = first
    if "is_multilabel" in df_columns:
        multi = F.coalesce(
            F.lower(F.trim(F.col("is_multilabel").cast("string"))).isin("1", "true", "yes"),
            F.lit(False))
    else:
        multi = F.size(lst) > 1
    return [lst.alias("label_list"), prim.alias("primary_label"), multi.alias("is_multilabel")]
