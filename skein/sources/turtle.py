"""Bulk loading of Turtle documents, statement by statement.

A document comes as numbered lines, so a large one is spread over many tasks.  A
statement ends with the line whose last mark is a full stop outside of literals and
IRIs.  As a short literal can't go over the end of a line, a quote left open also ends
the statement: that one is rejected, and reading goes on with the next line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
XSD = "http://www.w3.org/2001/XMLSchema#"
TRIPLE = "struct<s:string, p:string, o:string, o_kind:string, datatype:string, lang:string>"

_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_IRI = r'<[^<>"{}|^`\\\s]*+>'
_NAME = r"(?:[A-Za-z][\w-]*)?:(?:[\w%-]|[.:](?=[\w%:.-]))*"
_TOKEN = re.compile(rf"""\s*(?:(?P<iri>{_IRI})|(?P<literal>{_LITERAL})(?:@(?P<lang>[A-Za-z]+(?:-[A-Za-z0-9]+)*)
    |\^\^(?P<type>{_IRI}|{_NAME}))?|(?P<blank>_:\w(?:[\w.-]*[\w-])?)|(?P<number>[+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?)
    |(?P<boolean>true|false)\b|(?P<name>{_NAME})|(?P<a>a)(?=[\s<"_])|(?P<mark>[;,.])|(?P<comment>\#.*))""", re.X)
_ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|(.))", re.S)
_CONTROL = {"t": "\t", "n": "\n", "r": "\r", "b": "\b", "f": "\f"}


class Damaged(ValueError):
    """A statement that isn't Turtle; the message says why."""


def _unescape(text: str) -> str:
    return _ESCAPE.sub(lambda m: chr(int(m[1] or m[2], 16)) if m[1] or m[2] else _CONTROL.get(m[3], m[3]), text)


def parse_statement(text: str, prefixes: dict[str, str], scope: str) -> list[tuple]:
    """The triples of one statement; blank nodes get names that begin with ``scope``."""
    def full(name: str) -> str:
        if name.startswith("<"):
            return name[1:-1]
        prefix, _, local = name.partition(":")
        if prefix not in prefixes:
            raise Damaged(f"unknown prefix {prefix!r}")
        return prefixes[prefix] + local

    def term(token: re.Match) -> tuple:
        if token["iri"] or token["name"]:
            return full(token["iri"] or token["name"]), "iri", None, None
        if token["a"]:
            return RDF_TYPE, "iri", None, None
        if token["blank"]:
            return scope + token["blank"][2:], "bnode", None, None
        if token["literal"]:
            kind = full(token["type"]) if token["type"] else None
            return _unescape(token["literal"][1:-1]), "literal", kind, token["lang"]
        if token["boolean"]:
            return token["boolean"], "literal", XSD + "boolean", None
        number = token["number"]
        kind = "double" if "e" in number.lower() else "decimal" if "." in number else "integer"
        return number, "literal", XSD + kind, None

    at, found, terms, ended = 0, [], [], False
    text = text.rstrip()
    while at < len(text):
        token = _TOKEN.match(text, at)
        if not token:
            raise Damaged("open literal" if text[at:].lstrip().startswith('"') else "unreadable term")
        at = token.end()
        if token["comment"]:
            continue
        if ended:
            raise Damaged("text after the end")
        if not token["mark"]:
            terms.append(term(token))
            place = len(terms)
            if place > 3 or place < 3 and terms[-1][1] == "literal" or place == 2 and terms[-1][1] == "bnode":
                raise Damaged("misplaced term")
            continue
        if len(terms) != 3:
            # A list may end with a semicolon.
            if not (len(terms) == 1 and found and token["mark"] in ";."):
                raise Damaged("missing term")
        else:
            found.append((terms[0][0], terms[1][0], *terms[2]))
        ended = token["mark"] == "."
        terms = terms[: {";": 1, ",": 2, ".": 0}[token["mark"]]]
    if not ended:
        raise Damaged("no full stop")
    return found


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file_name", "line_no", "text", "reason", "triples"]
    kind = pa.list_(pa.struct([(x, pa.string()) for x in ("s", "p", "o", "o_kind", "datatype", "lang")]))
    for batch in batches:
        triples, reasons = [], []
        for row in batch.to_pylist():
            try:
                read = parse_statement(row["text"], dict(row["prefixes"] or []), f"_:{row['file_name']}/")
                triples.append([dict(zip(("s", "p", "o", "o_kind", "datatype", "lang"), x)) for x in read])
                reasons.append(None)
            except Damaged as damage:
                triples.append([])
                reasons.append(str(damage))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(x) for x in names[:3]), pa.array(reasons, pa.string()), pa.array(triples, kind)], names)


def parse_turtle(lines: DataFrame, block_lines: int = 1 << 16) -> DataFrame:
    """A row for each statement of Turtle lines (``file_name``, ``line_no``, ``line``):
    where it starts, its ``text``, the ``reason`` if it is damaged, else its ``triples``.

    Statements are numbered per block of lines and blocks by their sums, so no task holds
    a whole document.  ``@prefix`` and ``PREFIX`` lines count in their own file only.
    """
    text = F.trim("line", F.lit(" \t\r"))
    lines = lines.select("file_name", "line_no", text.alias("line")).filter("line <> '' AND line NOT LIKE '#%'")
    directive = r"(?i)^@?prefix\s+((?:[a-z][\w-]*)?):\s*<([^>]*)>\s*\.?$"
    is_prefix = F.col("line").rlike(directive)
    prefixes = lines.filter(is_prefix).groupBy("file_name").agg(F.map_from_entries(F.array_distinct(F.collect_list(
        F.struct(F.regexp_extract("line", directive, 1), F.regexp_extract("line", directive, 2))))).alias("prefixes"))

    bare = F.regexp_replace("line", _LITERAL, "")
    bare = F.regexp_replace(F.regexp_replace(bare, _IRI, ""), r"\s*#.*$", "")
    window = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    lines = (lines.filter(~is_prefix).withColumn("ends", (bare.endswith(".") | bare.contains('"')).cast("bigint"))
             .withColumn("block", F.floor(F.col("line_no") / block_lines)))
    blocks = (lines.groupBy("file_name", "block").agg(F.sum("ends").alias("ends"))
              .select("file_name", "block", F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("earlier")))
    statements = (lines.withColumn("inside", F.coalesce(F.sum("ends").over(window), F.lit(0)))
                  .join(blocks, ["file_name", "block"]).groupBy("file_name", F.expr("earlier + inside").alias("number"))
                  .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
                  .select("file_name", F.expr("lines[0].line_no").alias("line_no"),
                          F.array_join("lines.line", "\n").alias("text")))
    return statements.join(prefixes, "file_name", "left").mapInArrow(
        _parse, f"file_name string, line_no bigint, text string, reason string, triples array<{TRIPLE}>")


def load_turtle(statements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct triples, and the damaged statements with file, line, reason and text, of
    what ``parse_turtle`` gives.  Store that first, or it is read twice."""
    triples = statements.select(F.inline("triples")).distinct()
    return triples, statements.filter("reason IS NOT NULL").select("file_name", "line_no", "reason", "text")
