"""Graph loading, rules, entailment and the university queries.

Entailment is checked against a plain forward-chaining reasoner written here
over Python sets, run on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skein.operators import graph as G
from skein.plans import graph as GP
from skein.sources.ntriples import load_ntriples, ntriples_lines
from tests.oracle import assert_same

UB = GP.UB


def brute_entail(triples: set[tuple]) -> set[tuple]:
    """Naive fixpoint of the six rules over (s, p, o, kind, datatype, lang)."""
    g = set(triples)

    def closure(pairs):
        c = set(pairs)
        while True:
            new = {(a, d) for a, b in c for b2, d in c if b == b2} - c
            if not new:
                return c
            c |= new

    def kind(x):
        return "bnode" if x.startswith("_:") else "iri"

    while True:
        sub_c = closure({(s, o) for s, p, o, k, *_ in g if p == G.SUBCLASS and k != "literal"})
        sub_p = closure({(s, o) for s, p, o, k, *_ in g if p == G.SUBPROPERTY and k != "literal"})
        inv = {(s, o) for s, p, o, *_ in g if p == G.INVERSE}
        inv |= {(b, a) for a, b in inv}
        trans = {s for s, p, o, *_ in g if p == G.RDF_TYPE and o == G.TRANSITIVE}
        new = set()
        new |= {(a, G.SUBCLASS, b, kind(b), None, None) for a, b in sub_c}
        new |= {(a, G.SUBPROPERTY, b, kind(b), None, None) for a, b in sub_p}
        up = {}
        for a, b in sub_c:
            up.setdefault(a, set()).add(b)
        upp = {}
        for a, b in sub_p:
            upp.setdefault(a, set()).add(b)
        for s, p, o, k, dt, lg in g:
            if p == G.RDF_TYPE:
                new |= {(s, G.RDF_TYPE, d, kind(d), None, None) for d in up.get(o, ())}
            new |= {(s, q, o, k, dt, lg) for q in upp.get(p, ())}
            if k != "literal":
                new |= {(o, q, s, kind(s), None, None) for pp, q in inv if pp == p}
        for prop in trans:
            edges = {(s, o) for s, p, o, k, *_ in g if p == prop and k != "literal"}
            new |= {(a, prop, b, kind(b), None, None) for a, b in closure(edges)}
        # class definitions
        eq = {(s, o) for s, p, o, *_ in g if p == G.EQUIVALENT_CLASS}
        defs = []
        for cls, x in eq:
            heads = [o for s, p, o, *_ in g if s == x and p == G.INTERSECTION]
            members, cells = [], list(heads)
            while cells:
                c = cells.pop()
                members += [o for s, p, o, *_ in g if s == c and p == G.RDF_FIRST]
                cells += [o for s, p, o, *_ in g if s == c and p == G.RDF_REST and o != G.RDF + "nil"]
            bases = [m for m in members if not m.startswith("_:")]
            for m in members:
                props = [o for s, p, o, *_ in g if s == m and p == G.ON_PROPERTY]
                fills = [o for s, p, o, *_ in g if s == m and p == G.SOME_VALUES]
                defs += [(cls, b, pr, f) for b in bases for pr in props for f in fills]
        types = {(s, o) for s, p, o, *_ in g if p == G.RDF_TYPE}
        for cls, base, prop, filler in defs:
            for s, p, o, k, *_ in g:
                if p == prop and k != "literal" and (s, base) in types and (o, filler) in types:
                    new.add((s, G.RDF_TYPE, cls, kind(cls), None, None))
            new |= {(x, G.RDF_TYPE, base, kind(base), None, None) for x, t in types if t == cls}
        # sameAs
        parent = {}

        def find(x):
            while parent.get(x, x) != x:
                x = parent[x]
            return x
        for s, p, o, k, *_ in g:
            if p == G.SAME_AS and k == "iri" and not s.startswith("_:"):
                a, b = find(s), find(o)
                if a != b:
                    parent[max(a, b)] = min(a, b)
        groups = {}
        for x in set(parent) | set(parent.values()):
            groups.setdefault(find(x), set()).add(x)
        alias = {m: grp for grp in groups.values() for m in grp}
        for grp in groups.values():
            new |= {(a, G.SAME_AS, b, "iri", None, None) for a in grp for b in grp if a != b}
        for s, p, o, k, dt, lg in g:
            ss = alias.get(s, {s})
            oo = alias.get(o, {o}) if k == "iri" else {o}
            new |= {(a, p, b, k, dt, lg) for a in ss for b in oo
                    if not (p == G.SAME_AS and a == b)}
        if new <= g:
            return g
        g |= new


@pytest.fixture(scope="module")
def small_graph(spark, sf001):
    return GP.load_graph(spark, sf001)


def test_load_matches_checking_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(GP.load_ntriples(spark, d), GP.LOAD_NTRIPLES_SQL, d)
        assert_same(GP.describe_graph_subject(spark, d), GP.DESCRIBE_GRAPH_SUBJECT_SQL, d)


def test_ntriples_parse_cases(spark):
    # Made-up N-Triples lines for the test, one deliberately malformed.
    rows = [
        ("f.nt", 1, '<http://a> <http://p> "x \\"q\\" \\\\ \\u00e9\\U0001F600"@fr .'),
        ("f.nt", 2, "_:b1 <http://p> _:b2 ."),
        ("f.nt", 3, '<http://a> <http://p> "5"^^<http://www.w3.org/2001/XMLSchema#integer> .'),
        ("f.nt", 4, "   # comment"),
        ("f.nt", 5, ""),
        ("f.nt", 6, "http://a not a triple"),
        ("g.nt", 1, "_:b1 <http://p> <http://o> ."),
        ("f.nt", 7, "_:b1 <http://p> _:b2 ."),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    triples, rejects = load_ntriples(lines)
    got = {tuple(r) for r in triples.collect()}
    assert ("http://a", "http://p", 'x "q" \\ é\U0001F600', "literal", None, "fr") in got
    assert ("_:f.nt/b1", "http://p", "_:f.nt/b2", "bnode", None, None) in got
    assert ("_:g.nt/b1", "http://p", "http://o", "iri", None, None) in got
    assert ("http://a", "http://p", "5", "literal",
            "http://www.w3.org/2001/XMLSchema#integer", None) in got
    assert len(got) == 4
    assert [r.line_no for r in rejects.collect()] == [6]
    # Writing and reading back gives the same graph up to blank-node names.
    back, _ = load_ntriples(ntriples_lines(triples).select(
        F.lit("out.nt").alias("file_name"), F.lit(1).cast("bigint").alias("line_no"), "line"))
    assert back.count() == 4
    assert back.filter(F.col("o_kind") == "literal").count() == 2


def test_unknown_format_rejected(spark, small_graph, tmp_path):
    with pytest.raises(ValueError):
        GP.export_graph(small_graph, "json-ld", str(tmp_path / "x"))


def test_entailment_matches_brute_force(spark, sf001, small_graph):
    stated = {tuple(r) for r in small_graph.collect()}
    want = brute_entail(stated)
    got = {tuple(r) for r in GP.graph_entailment(spark, sf001).collect()}
    assert got == want
    # No rule adds anything to the entailed graph.
    again = G.entail(GP.graph_entailment(spark, sf001))
    assert again.count() == len(got)


def test_single_rules_are_subsets_of_entailment(spark, sf001):
    full = {tuple(r) for r in GP.graph_entailment(spark, sf001).collect()}
    for rule in (GP.infer_subclass, GP.infer_subproperty, GP.infer_inverse, GP.infer_transitive,
                 GP.infer_same_as, GP.infer_defined_class):
        rows = {tuple(r) for r in rule(spark, sf001).collect()}
        assert rows <= full, rule.__name__


def test_transitive_cycle_terminates(spark):
    tp = "http://x/p"
    rows = [(tp, G.RDF_TYPE, G.TRANSITIVE, "iri", None, None),
            ("a", tp, "b", "iri", None, None), ("b", tp, "c", "iri", None, None),
            ("c", tp, "a", "iri", None, None)]
    g = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in G.COLUMNS))
    out = {(r.s, r.o) for r in G.entail(g).filter(F.col("p") == tp).collect()}
    assert out == {(x, y) for x in "abc" for y in "abc"}
    with pytest.raises(G.RoundLimitError):
        G.entail(g, max_rounds=1)


QUERIES = [getattr(GP, f"lubm_q{i:02d}") for i in range(1, 15)]


def _brute_answers(full):
    def has(s, p, o):
        return (s, p, o) in full

    def typed(x, c):
        return (x, G.RDF_TYPE, UB + c) in full
    spo = {(s, p, o) for s, p, o, *_ in full}
    by_p = {}
    for s, p, o in spo:
        by_p.setdefault(p, []).append((s, o))
    full = spo

    def ub(p):
        return by_p.get(UB + p, [])
    c, dept, univ = ("http://u0.example.org/dept0/GraduateCourse0", "http://u0.example.org/dept0",
                     "http://u0.example.org")
    return {
        1: {(x,) for x, o in ub("takesCourse") if o == c and typed(x, "GraduateStudent")},
        2: {(x, y, z) for x, y in ub("undergraduateDegreeFrom") for x2, z in ub("memberOf")
            if x2 == x and has(z, UB + "subOrganizationOf", y) and typed(x, "GraduateStudent")
            and typed(y, "University") and typed(z, "Department")},
        5: {(x,) for x, o in ub("memberOf") if o == dept and typed(x, "Person")},
        6: {(x,) for x, o in by_p.get(G.RDF_TYPE, []) if o == UB + "Student"},
        9: {(x, y, z) for x, y in ub("advisor") for y2, z in ub("teacherOf")
            if y2 == y and has(x, UB + "takesCourse", z) and typed(x, "Student")
            and typed(y, "Faculty") and typed(z, "Course")},
        11: {(x,) for x, o in ub("subOrganizationOf") if o == univ and typed(x, "ResearchGroup")},
        13: {(x,) for u, x in ub("hasAlumnus") if u == univ and typed(x, "Person")},
        14: {(x,) for x, o in by_p.get(G.RDF_TYPE, []) if o == UB + "UndergraduateStudent"},
    }


def test_university_queries(spark, sf001, small_graph):
    want = _brute_answers(brute_entail({tuple(r) for r in small_graph.collect()}))
    for i, q in enumerate(QUERIES, start=1):
        got = {tuple(r) for r in q(spark, sf001).collect()}
        if i in want:
            assert got == want[i], q.__name__
    assert want[6] and want[13] and want[2]


def test_orders_to_triples_and_lookup(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(GP.orders_to_triples(spark, d), GP.ORDERS_TO_TRIPLES_SQL, d)
        assert_same(GP.purchase_order_lookup(spark, d), GP.PURCHASE_ORDER_LOOKUP_SQL, d)


def test_export_ntriples_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(GP.export_ntriples(spark, d), GP.EXPORT_NTRIPLES_SQL, d)


def test_turtle_export_keeps_every_triple(spark, sf001):
    blocks = [r.block for r in GP.export_turtle(spark, sf001).collect()]
    lines = set()
    for b in blocks:
        assert b.endswith(" .")
        subj, rest = b[:-2].split(" ", 1)
        for po in rest.split(" ;\n    "):
            lines.add(f"{subj} {po} .")
    want = {r.line for r in GP.export_ntriples(spark, sf001).collect()}
    assert lines == want


def test_turtle_reader_round_trip(spark, sf001, tmp_path):
    from skein.sources.ntriples import read_turtle_flat
    g = GP.load_graph(spark, sf001)
    out = str(tmp_path / "ttl")
    GP.export_graph(g, "turtle", out)
    back = read_turtle_flat(spark, out)
    plain = {tuple(r) for r in g.filter(~F.col("s").startswith("_:") & (F.col("o_kind") != "bnode"))
             .collect()}
    got = {tuple(r) for r in back.filter(~F.col("s").startswith("_:") & (F.col("o_kind") != "bnode"))
           .collect()}
    assert got == plain
    assert back.count() == g.count()


def test_turtle_reader_prefixes_and_lists(spark, tmp_path):
    path = tmp_path / "shop.ttl"
    path.write_text('@prefix ex: <http://ex.org/> .\n'
                    'ex:Henley a ex:Shirts ;\n'
                    '    ex:size 42, "L"@en ;\n'
                    '    ex:price "9.5"^^<http://www.w3.org/2001/XMLSchema#decimal> .\n'
                    'ex:Shirts <http://www.w3.org/2000/01/rdf-schema#subClassOf> ex:Clothes .\n')
    from skein.sources.ntriples import read_turtle_flat
    got = {tuple(r) for r in read_turtle_flat(spark, str(path)).collect()}
    xsd = "http://www.w3.org/2001/XMLSchema#"
    assert got == {
        ("http://ex.org/Henley", G.RDF_TYPE, "http://ex.org/Shirts", "iri", None, None),
        ("http://ex.org/Henley", "http://ex.org/size", "42", "literal", xsd + "integer", None),
        ("http://ex.org/Henley", "http://ex.org/size", "L", "literal", None, "en"),
        ("http://ex.org/Henley", "http://ex.org/price", "9.5", "literal", xsd + "decimal", None),
        ("http://ex.org/Shirts", G.SUBCLASS, "http://ex.org/Clothes", "iri", None, None),
    }


def test_convert_rdf_formats(spark, sf001, tmp_path):
    from skein.sources.ntriples import convert_rdf
    nt = str(tmp_path / "nt")
    GP.export_graph(GP.load_graph(spark, sf001), "ntriples", nt)
    ttl = str(tmp_path / "ttl")
    convert_rdf(spark, nt, "ntriples", "turtle", ttl)
    back = convert_rdf(spark, ttl, "turtle", "ntriples", str(tmp_path / "nt2"))
    assert back.count() == GP.load_graph(spark, sf001).count()
    with pytest.raises(ValueError):
        convert_rdf(spark, nt, "n3", "turtle", str(tmp_path / "x"))
    with pytest.raises(ValueError):
        convert_rdf(spark, nt, "ntriples", "jsonld", str(tmp_path / "y"))


def test_rdfxml_reader(spark, tmp_path):
    from skein.sources.ntriples import read_rdfxml_flat
    # A made-up flat RDF/XML file.
    (tmp_path / "a.rdf").write_text(
        '<?xml version="1.0"?>\n'
        '<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" '
        'xmlns:ub="http://onto.example.org/univ-bench#">\n'
        '  <rdf:Description rdf:about="http://u0.example.org/dept0">\n'
        '    <rdf:type rdf:resource="http://onto.example.org/univ-bench#Department"/>\n'
        '    <ub:name>Department0</ub:name>\n'
        '    <ub:budget rdf:datatype="http://www.w3.org/2001/XMLSchema#integer">125</ub:budget>\n'
        '    <ub:comment xml:lang="fr">Dept 0</ub:comment>\n'
        '  </rdf:Description>\n'
        '  <rdf:Description rdf:about="http://u0.example.org/dept1">\n'
        '    <ub:name>Department1</ub:name>\n    <ub:name>Dept One</ub:name>\n'
        '  </rdf:Description>\n</rdf:RDF>\n', encoding="utf-8")
    got = {tuple(r) for r in read_rdfxml_flat(spark, str(tmp_path / "a.rdf"),
                                              {"ub": UB}).collect()}
    d0, d1 = "http://u0.example.org/dept0", "http://u0.example.org/dept1"
    assert got == {
        (d0, G.RDF_TYPE, UB + "Department", "iri", None, None),
        (d0, UB + "name", "Department0", "literal", None, None),
        (d0, UB + "budget", "125", "literal", "http://www.w3.org/2001/XMLSchema#integer", None),
        (d0, UB + "comment", "Dept 0", "literal", None, "fr"),
        (d1, UB + "name", "Department1", "literal", None, None),
        (d1, UB + "name", "Dept One", "literal", None, None),
    }


def test_same_as_long_chain(spark):
    # A made-up chain of aliases, longer than a few rounds of neighbour steps.
    n = 40
    rows = [(f"http://x/{i}", G.SAME_AS, f"http://x/{i + 1}", "iri", None, None) for i in range(n)]
    g = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in G.COLUMNS))
    groups = {r.member: r.group for r in G.alias_groups(g, max_rounds=12).collect()}
    assert len(groups) == n + 1 and set(groups.values()) == {"http://x/0"}


def test_transitive_closure_long_chain(spark):
    n = 64
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)], "a int, b int")
    pairs = G.transitive_closure(edges, max_rounds=10)
    assert pairs.count() == n * (n + 1) // 2
    with pytest.raises(G.RoundLimitError):
        G.transitive_closure(edges, max_rounds=3)


def test_entailed_class_counts(spark, sf001, small_graph):
    stated = {tuple(r) for r in small_graph.collect()}
    full = brute_entail(stated)
    want = {}
    for s, p, o, k, *_ in full:
        if p == G.RDF_TYPE and k == "iri":
            want.setdefault(o, [0, 0])
            want[o][0] += 1
            want[o][1] += int((s, p, o, k, None, None) in stated)
    got = {r.cls: [r.instances, r.stated] for r in GP.entailed_class_counts(spark, sf001).collect()}
    assert got == want


def _graph(spark, rows):
    return spark.createDataFrame([(*r, None, None) if len(r) == 4 else r for r in rows],
                                 "s string, p string, o string, o_kind string, datatype string, lang string")


def test_literals_never_match_resources_of_the_same_text(spark):
    g = _graph(spark, [("http://x/a", "p", "http://x/b", "literal"), ("http://x/c", "p", "http://x/b", "iri"),
                       ("http://x/b", "q", "v", "literal"), ("http://x/d", "p", "v", "literal", None, "en"),
                       ("http://x/e", "p", "v", "literal", G.XSD + "string", None)])
    assert [r.s for r in G.match_pattern(g, "?s", "p", "http://x/b").collect()] == ["http://x/c"]
    assert [r.s for r in G.match_pattern(g, "?s", "p", '"v"').collect()] == ["http://x/e"]
    joined = G.match_patterns(g, [("?x", "p", "?y"), ("?y", "q", "?z")], ["x", "z"])
    assert [tuple(r) for r in joined.collect()] == [("http://x/c", "v")]


def test_star_gives_each_combination_of_objects(spark):
    g = _graph(spark, [("a", "kind", "k", "literal"), ("a", "n", "1", "literal"), ("a", "n", "2", "literal"),
                       ("b", "kind", "k", "literal"), ("b", "n", "3", "literal"), ("b", "m", "4", "literal"),
                       ("c", "kind", "other", "literal"), ("c", "n", "5", "literal"), ("d", "kind", "k", "literal")])
    found = G.match_star(g, {"kind": '"k"', "n": "?n"}, {"m": "?m"})
    assert {tuple(r) for r in found.collect()} == {("a", "1", None), ("a", "2", None), ("b", "3", "4")}


def test_derived_schema_statements_take_effect(spark):
    """A property below rdfs:subClassOf states a class hierarchy that types must follow."""
    g = _graph(spark, [("within", G.SUBPROPERTY, G.SUBCLASS, "iri"), ("Dog", "within", "Animal", "iri"),
                       ("rex", G.RDF_TYPE, "Dog", "iri")])
    closed = G.entail(g)
    assert closed.filter("s = 'rex' AND o = 'Animal'").count() == 1
    assert G.minus(G.entail(closed), closed).count() == 0


def test_supply_chain_questions(spark, tmp_path):
    n, kind = "<http://scm.example.org/%s>", "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
    facts = [("C1", None, "Customer"), ("C1", "hasBusinessUnit", "B1"), ("B1", "hasLocation", "L1"),
             ("L1", "hasShipping", "A1"), ("A1", "hasShippingValidityStatus", '"false"'),
             ("C2", None, "Customer"), ("C2", "hasShippingValidityStatus", '"false"'),
             ("C2", "hasBusinessUnit", "B2"), ("B2", "hasLocation", "L2"), ("L2", "hasShipping", "A2"),
             ("A2", "hasShippingValidityStatus", '"false"@en'), ("E1", None, "Employee"), ("P1", None, "Person"),
             ("C3", "hasBusinessUnit", "B1")]
    lines = [("f", i, f"{n % s} {n % p if p else kind} {o if o[0] == '\"' else n % o} .")
             for i, (s, p, o) in enumerate(facts)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(
        f"{tmp_path}/supply_chain_lines.parquet")
    found = {(r.query, r.x.rsplit("/", 1)[1]) for r in GP.supply_chain_audit(spark, str(tmp_path)).collect()}
    assert found == {("customers", "C1"), ("customers", "C2"), ("invalid_shipping_by_path", "C1"),
                     ("invalid_shipping_by_property", "C2"), ("employees", "E1"), ("persons", "P1")}
