"""Turtle loading around damaged statements, and RDF/XML written and read back."""

import glob

import pytest
from skein.sources.ntriples import load_ntriples
from skein.sources.turtle import Damaged, load_turtle, parse_statement, parse_turtle

SCHEMA = "s string, p string, o string, o_kind string, datatype string, lang string"
XSD = "http://www.w3.org/2001/XMLSchema#"

# Made up for the test: several of its statements are damaged on purpose.
DOCUMENT = r'''
@prefix ex: <http://x/> .
PREFIX : <http://y#>
# a comment with "quotes . ; ,
ex:a a ex:Thing , :Other ;   # and one after a list
    ex:name "one; two, three. \"four\" # five"@en-GB ;
    ex:size 4 , 4.5 , -1e3 , true .
ex:b ex:name "no end .
ex:c ex:knows _:n1 , <http://z/#it.> ; .
ex:c "literal" ex:d .
nope:c ex:knows ex:d .
ex:long ex:text "%s"^^<http://x/kind> .
ex:d ex:open ex:e ;
    ex:name "cut off .
_:n1 ex:note "tab\tline\nhigh é \U0001F600" .
ex:last ex:knows ex:d''' % ("long, text. " * 5000)


@pytest.mark.parametrize("block_lines", [1 << 16, 3])
def test_damaged_statements_leave_their_neighbours_alone(spark, block_lines):
    lines = [("f", i, x) for i, x in enumerate(DOCUMENT.splitlines())] + [("g", 0, "ex:a ex:b ex:c .")]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string").repartition(3)
    triples, rejects = load_turtle(parse_turtle(df, block_lines))
    x, kind = "http://x/", "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
    assert {tuple(r) for r in triples.collect()} == {
        (x + "a", kind, x + "Thing", "iri", None, None), (x + "a", kind, "http://y#Other", "iri", None, None),
        (x + "a", x + "name", 'one; two, three. "four" # five', "literal", None, "en-GB"),
        (x + "a", x + "size", "4", "literal", XSD + "integer", None),
        (x + "a", x + "size", "4.5", "literal", XSD + "decimal", None),
        (x + "a", x + "size", "-1e3", "literal", XSD + "double", None),
        (x + "a", x + "size", "true", "literal", XSD + "boolean", None),
        (x + "c", x + "knows", "_:f/n1", "bnode", None, None), (x + "c", x + "knows", "http://z/#it.", "iri", None, None),
        (x + "long", x + "text", "long, text. " * 5000, "literal", x + "kind", None),
        ("_:f/n1", x + "note", "tab\tline\nhigh é \U0001F600", "literal", None, None)}
    assert sorted((r["file_name"], r["line_no"], r["reason"]) for r in rejects.collect()) == [
        ("f", 7, "open literal"), ("f", 9, "misplaced term"), ("f", 10, "unknown prefix 'nope'"),
        ("f", 12, "open literal"), ("f", 15, "no full stop"), ("g", 0, "unknown prefix 'ex'")]


def test_incomplete_statements_are_damaged():
    for text in ("<a> <b> .", "<a> <b> <c> <d> .", "<a> .", "<a> <b> <c> . <d>", "<a> <b> <c> ; <d> ."):
        with pytest.raises(Damaged):
            parse_statement(text, {}, "_:")


def test_one_match_gives_all_parts_of_a_statement(spark):
    lines = spark.createDataFrame([("f", 1, '<a> <b> "x"@en .'), ("f", 2, "_:q <b> <c> ."), ("f", 3, "<a> <b>")],
                                  "file_name string, line_no long, line string")
    triples, rejects = load_ntriples(lines)
    assert {tuple(r) for r in triples.collect()} == {("a", "b", "x", "literal", None, "en"),
                                                     ("_:f/q", "b", "c", "iri", None, None)}
    assert [r["line_no"] for r in rejects.collect()] == [3]
    assert "regexp_extract(" not in triples._jdf.queryExecution().optimizedPlan().toString()
