"""Coding standard checks of Python source files, by line and by syntax tree."""

from __future__ import annotations

import ast
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from quarry.operators.code import parse_source

MAX_LINE = 79


def layout_issues(source: str) -> Iterator[tuple[int, str]]:
    """(line, rule) for lines that are too long, end in white space or mix tabs and spaces in front."""
    for number, line in enumerate(re.split(r"\r\n|\r|\n", source), 1):
        indent = line[: len(line) - len(line.lstrip(" \t"))]
        if len(line) > MAX_LINE:
            yield number, "long_line"
        if line.endswith((" ", "\t")):
            yield number, "trailing_space"
        if " " in indent and "\t" in indent:
            yield number, "mixed_indent"


def _compared_constants(node: ast.Compare) -> Iterator[object]:
    """The constants None, True and False that stand beside == or !=."""
    sides = [node.left, *node.comparators]
    for i, op in enumerate(node.ops):
        if isinstance(op, (ast.Eq, ast.NotEq)):
            yield from (s.value for s in sides[i : i + 2] if isinstance(s, ast.Constant) and (s.value is None or isinstance(s.value, bool)))


def syntax_issues(tree: ast.Module) -> Iterator[tuple[int, str]]:
    """(line, rule) for imports, comparisons, names and missing docstrings."""
    for node in ast.walk(tree):
        match node:
            case ast.Import(names=[_, _, *_]):
                yield node.lineno, "multiple_imports"
            case ast.ImportFrom(names=[ast.alias(name="*")]):
                yield node.lineno, "wildcard_import"
            case ast.Compare():
                for value in _compared_constants(node):
                    yield node.lineno, "none_comparison" if value is None else "bool_comparison"
            case ast.FunctionDef() | ast.AsyncFunctionDef() if any(c.isupper() for c in node.name):
                yield node.lineno, "function_name"
            case ast.ClassDef():
                name = node.name.lstrip("_")
                if not name[:1].isupper() or "_" in name:
                    yield node.lineno, "class_name"
        if isinstance(node, (ast.Module, ast.ClassDef, ast.FunctionDef, ast.AsyncFunctionDef)) and ast.get_docstring(node, clean=False) is None:
            yield getattr(node, "lineno", 1), "no_docstring"


def style_issues(source: str | None) -> list[tuple[int, str]]:
    """Each broken rule once per line, in order. A file that does not parse is checked by line only."""
    tree = parse_source(source)
    return sorted({*layout_issues(source or ""), *(syntax_issues(tree) if tree else ())})


def audit_style(files: DataFrame) -> DataFrame:
    """path, line and rule of everything in the files that breaks the standard."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(path, line, rule) for path, source in zip(batch["path"], batch["source"]) for line, rule in style_issues(source)]
            yield pd.DataFrame(rows, columns=["path", "line", "rule"])

    return files.select("path", "source").mapInPandas(run, "path string, line int, rule string")
