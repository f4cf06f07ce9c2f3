"""Corpus statistics of Python source files: syntax-tree profiles and complexity.

Each file is parsed with the standard library's ``ast`` module (the text is never
executed) inside an Arrow-batched ``mapInPandas``; Spark does the grouping.
"""

from __future__ import annotations

import ast
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letter ranks: the highest complexity of each rank A to E; above is F.
RANKS = (("A", 5), ("B", 10), ("C", 20), ("D", 30), ("E", 40))


def parse_source(source: str):
    """The module's syntax tree, or None when the text is not valid Python."""
    try:
        return ast.parse(source or "")
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return None


def node_counts(source: str) -> list[tuple[str | None, int]] | None:
    """(node kind, count) pairs of a parsed file; None when it does not parse."""
    tree = parse_source(source)
    if tree is None:
        return None
    return sorted(Counter(type(n).__name__ for n in ast.walk(tree)).items())


def _decisions(node: ast.AST) -> int:
    """Decision points in ``node``'s subtree, not entering nested functions or classes."""
    count = 0
    stack = list(ast.iter_child_nodes(node))
    while stack:
        n = stack.pop()
        if isinstance(n, (ast.FunctionDef, ast.AsyncFunctionDef, ast.ClassDef)):
            continue
        if isinstance(n, (ast.If, ast.For, ast.AsyncFor, ast.While, ast.ExceptHandler, ast.Assert, ast.IfExp)):
            count += 1
        elif isinstance(n, ast.comprehension):
            count += 1 + len(n.ifs)
        elif isinstance(n, ast.BoolOp):
            count += len(n.values) - 1
        stack.extend(ast.iter_child_nodes(n))
    return count


def function_complexities(source: str) -> list[tuple[str, int, int]]:
    """(name, def line, complexity) of every def and async def at any depth."""
    tree = parse_source(source)
    if tree is None:
        return []
    out = []
    for n in ast.walk(tree):
        if isinstance(n, (ast.FunctionDef, ast.AsyncFunctionDef)):
            body = ast.Module(body=n.body, type_ignores=[])
            out.append((n.name, n.lineno, 1 + _decisions(body)))
    return out


def complexity_rank(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for letter, top in RANKS:
        expr = F.when(c <= top, letter) if expr is None else expr.when(c <= top, letter)
    return expr.otherwise("F")


def profile_files(files: DataFrame) -> DataFrame:
    """path, parses, node_type, n: node counts of parsed files; one row for the others."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, source in zip(batch["path"], batch["source"]):
                counts = node_counts(source)
                if counts is None:
                    rows.append((path, False, None, 0))
                else:
                    rows.extend((path, True, kind, n) for kind, n in counts)
            yield pd.DataFrame(rows, columns=["path", "parses", "node_type", "n"])

    return files.select("path", "source").mapInPandas(run, "path string, parses boolean, node_type string, n bigint")


def complexity(files: DataFrame) -> DataFrame:
    """path, name, line, complexity and rank of every function in the files."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, source in zip(batch["path"], batch["source"]):
                rows.extend((path, name, line, c) for name, line, c in function_complexities(source))
            yield pd.DataFrame(rows, columns=["path", "name", "line", "complexity"])

    found = files.select("path", "source").mapInPandas(run, "path string, name string, line int, complexity int")
    return found.withColumn("rank", complexity_rank("complexity"))
