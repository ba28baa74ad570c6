"""Graph jobs over a folder holding ``rdf_lines.parquet`` (N-Triples lines of
a university graph and its vocabulary) and the order and customer tables.

The entailed graph is computed once per input and stored in the session's
shared folder; the fourteen university queries read that stored table.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from skein.operators import graph as G
from skein.session import cut_lineage, input_tag, shared_dir, work_path
from skein.sources.ntriples import load_ntriples as parse_graph
from skein.sources.ntriples import ntriples_lines, turtle_blocks
from skein.sources.rdfxml import rdfxml_statements, read_rdfxml, write_rdfxml
from skein.sources.tables import read_table, spread, write_table, write_text
from skein.sources.turtle import load_turtle as read_statements
from skein.sources.turtle import parse_turtle

UB = "http://onto.example.org/univ-bench#"
ORDERS_BASE = "http://data.example.org/orders/"
SCM = "http://scm.example.org/"
RDF_FORMATS = ("ntriples", "turtle", "rdfxml")


def load_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct statements of the N-Triples lines (malformed lines skipped)."""
    triples, _ = parse_graph(spread(read_table(spark, data_dir, "rdf_lines")))
    return triples


def load_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines into a triples table and a quarantine of malformed
    lines, both written as Parquet; returns the stored triples."""
    triples, rejects = parse_graph(read_table(spark, data_dir, "rdf_lines"))
    out = work_path(spark, "triples")
    write_table(triples, f"{out}/triples")
    write_table(rejects, f"{out}/rejects")
    return spark.read.parquet(f"{out}/triples")


def export_graph(triples: DataFrame, fmt: str, path: str) -> DataFrame:
    """Write a graph as N-Triples, Turtle or RDF/XML text; other names are rejected."""
    if fmt == "ntriples":
        out = ntriples_lines(triples)
        write_text(out, "line", path)
        return out
    if fmt == "turtle":
        out = turtle_blocks(triples)
        write_text(out, "block", path)
        return out
    if fmt == "rdfxml":
        out = rdfxml_statements(triples)
        write_rdfxml(out, path)
        return out
    raise ValueError(f"unknown RDF format {fmt!r}; expected one of {RDF_FORMATS}")


def export_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded graph written back as canonical N-Triples lines."""
    return export_graph(load_graph(spark, data_dir), "ntriples", work_path(spark, "graph_nt"))


def export_turtle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded graph written as Turtle, one block per subject."""
    return export_graph(load_graph(spark, data_dir), "turtle", work_path(spark, "graph_ttl"))


def export_rdfxml(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded graph written as RDF/XML files and read back from them; triples that
    RDF/XML can't hold are quarantined beside the files with the reason."""
    out = work_path(spark, "graph_xml")
    statements = export_graph(cut_lineage(load_graph(spark, data_dir)), "rdfxml", f"{out}/files")
    write_table(statements.filter("reason IS NOT NULL").drop("element"), f"{out}/rejects")
    return read_rdfxml(spark, f"{out}/files")


def store_turtle(lines: DataFrame) -> DataFrame:
    """Load Turtle documents (``file_name``, ``line_no``, ``line``) into a triples table
    and a quarantine of damaged statements; returns the stored triples."""
    triples, rejects = read_statements(cut_lineage(parse_turtle(lines)))
    out = work_path(lines.sparkSession, "turtle")
    write_table(triples, f"{out}/triples")
    write_table(rejects, f"{out}/rejects")
    return lines.sparkSession.read.parquet(f"{out}/triples")


def describe_graph_subject(spark: SparkSession, data_dir: str,
                           subject: str = "http://u0.example.org/dept0") -> DataFrame:
    """Every stated (p, o) of one subject, without inference."""
    g = load_graph(spark, data_dir)
    return g.filter(F.col("s") == subject).select("p", "o", "o_kind", "datatype", "lang")


# ------------------------------------------------------------------ single rules

def _schema_and_graph(spark: SparkSession, data_dir: str):
    g = G.cut_lineage(load_graph(spark, data_dir))
    return g, G.read_schema(g)


def infer_subclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied types from the closed class hierarchy, plus the closed subclass pairs."""
    g, schema = _schema_and_graph(spark, data_dir)
    return G.minus(G.subclass_rule(g, schema), g)


def infer_subproperty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements copied to every super-property, plus the closed sub-property pairs."""
    g, schema = _schema_and_graph(spark, data_dir)
    return G.minus(G.subproperty_rule(g, schema), g)


def infer_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse statements for properties with a declared inverse (resource objects only)."""
    g, schema = _schema_and_graph(spark, data_dir)
    return G.minus(G.inverse_rule(g, schema), g)


def infer_transitive(spark: SparkSession, data_dir: str, max_rounds: int = 100) -> DataFrame:
    """Closure of every transitive property; fails at the round limit."""
    g, schema = _schema_and_graph(spark, data_dir)
    return G.minus(G.transitive_rule(g, schema, max_rounds), g)


def infer_same_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias pairs and statements copied across owl:sameAs components."""
    g = G.cut_lineage(load_graph(spark, data_dir))
    return G.minus(G.same_as_rule(g, G.alias_groups(g)), g)


def infer_domain_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types of subjects and resource objects of properties with a domain or range."""
    g, schema = _schema_and_graph(spark, data_dir)
    return G.minus(G.domain_range_rule(g, schema), g)


def infer_defined_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """One step of the class definitions over stated types."""
    g, schema = _schema_and_graph(spark, data_dir)
    return G.minus(G.defined_class_rule(g, schema), g)


# ------------------------------------------------------------------ entailment

def entailed_graph(spark: SparkSession, data_dir: str, domain_range: bool = False,
                   max_rounds: int = 100) -> DataFrame:
    """The stated and implied statements, stored once per input.

    The result is written below the shared folder under a tag of the input
    file, in folders by predicate; later calls with the same input read the
    stored table.
    """
    src = f"{data_dir.rstrip('/')}/rdf_lines.parquet"
    import skein.sources.ntriples as nt
    tag = input_tag(spark, src, G, nt) + ("-dr" if domain_range else "")
    path = f"{shared_dir(spark)}/entailed/{tag}"
    try:
        return spark.read.parquet(path).select(*G.COLUMNS)
    except AnalysisException:
        pass
    full = G.entail(load_graph(spark, data_dir), domain_range=domain_range,
                    max_rounds=max_rounds)
    # Folders by predicate let pattern filters skip whole predicates; the
    # range layout on (p, o, s) spreads the largest predicate (rdf:type) over
    # many writing tasks and sorts files so constant objects prune row groups.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = f"{path}.staged-{uuid.uuid4().hex[:12]}"
    (full.repartitionByRange(parts, "p", "o", "s").write
     .partitionBy("p").parquet(staged))
    # Publish with one atomic rename; if another job published first, its
    # copy is kept and read.
    jvm = spark.sparkContext._jvm
    src, dst = jvm.org.apache.hadoop.fs.Path(staged), jvm.org.apache.hadoop.fs.Path(path)
    fs = dst.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    published = not fs.exists(dst) and fs.rename(src, dst)
    return spark.read.parquet(path if published or fs.exists(dst) else staged) \
        .select(*G.COLUMNS)


def graph_entailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stated and implied statements with the rules applied together, stored once."""
    return entailed_graph(spark, data_dir)


def _a(var: str, cls: str) -> tuple[str, str, str]:
    return (var, G.RDF_TYPE, UB + cls)


def _ub(s: str, prop: str, o: str) -> tuple[str, str, str]:
    return (s, UB + prop, o)


def _lubm(spark, data_dir, patterns, select):
    return G.match_patterns(entailed_graph(spark, data_dir), patterns, select)


def lubm_q01(spark: SparkSession, data_dir: str,
             course: str = "http://u0.example.org/dept0/GraduateCourse0") -> DataFrame:
    """Graduate students taking ``course``."""
    return _lubm(spark, data_dir, [_ub("?x", "takesCourse", course), _a("?x", "GraduateStudent")],
                 ["x"])


def lubm_q02(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graduate students in a department of the university of their first degree."""
    return _lubm(spark, data_dir, [
        _ub("?x", "undergraduateDegreeFrom", "?y"), _ub("?x", "memberOf", "?z"),
        _ub("?z", "subOrganizationOf", "?y"), _a("?x", "GraduateStudent"),
        _a("?y", "University"), _a("?z", "Department")], ["x", "y", "z"])


def lubm_q03(spark: SparkSession, data_dir: str,
             author: str = "http://u0.example.org/dept0/AssistantProfessor0") -> DataFrame:
    """Publications of ``author``."""
    return _lubm(spark, data_dir, [_ub("?x", "publicationAuthor", author),
                                   _a("?x", "Publication")], ["x"])


def lubm_q04(spark: SparkSession, data_dir: str,
             dept: str = "http://u0.example.org/dept0") -> DataFrame:
    """Professors working for ``dept`` with name, e-mail and telephone."""
    return _lubm(spark, data_dir, [
        _ub("?x", "worksFor", dept), _a("?x", "Professor"), _ub("?x", "name", "?y1"),
        _ub("?x", "emailAddress", "?y2"), _ub("?x", "telephone", "?y3")],
        ["x", "y1", "y2", "y3"])


def lubm_q05(spark: SparkSession, data_dir: str,
             dept: str = "http://u0.example.org/dept0") -> DataFrame:
    """Persons who are members of ``dept``."""
    return _lubm(spark, data_dir, [_ub("?x", "memberOf", dept), _a("?x", "Person")], ["x"])


def lubm_q06(spark: SparkSession, data_dir: str) -> DataFrame:
    """All students, stated, by subclass or by taking a course."""
    return _lubm(spark, data_dir, [_a("?x", "Student")], ["x"])


def lubm_q07(spark: SparkSession, data_dir: str,
             teacher: str = "http://u0.example.org/dept0/AssociateProfessor0") -> DataFrame:
    """Students and the courses they take from ``teacher``."""
    return _lubm(spark, data_dir, [
        _ub(teacher, "teacherOf", "?y"), _ub("?x", "takesCourse", "?y"), _a("?y", "Course"),
        _a("?x", "Student")], ["x", "y"])


def lubm_q08(spark: SparkSession, data_dir: str, univ: str = "http://u0.example.org") -> DataFrame:
    """Students of the departments of ``univ`` with their e-mail addresses."""
    return _lubm(spark, data_dir, [
        _ub("?y", "subOrganizationOf", univ), _a("?y", "Department"),
        _ub("?x", "memberOf", "?y"), _a("?x", "Student"), _ub("?x", "emailAddress", "?z")],
        ["x", "y", "z"])


def lubm_q09(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students taking a course their advisor teaches."""
    return _lubm(spark, data_dir, [
        _ub("?x", "advisor", "?y"), _ub("?y", "teacherOf", "?z"), _ub("?x", "takesCourse", "?z"),
        _a("?x", "Student"), _a("?y", "Faculty"), _a("?z", "Course")], ["x", "y", "z"])


def lubm_q10(spark: SparkSession, data_dir: str,
             course: str = "http://u0.example.org/dept0/GraduateCourse0") -> DataFrame:
    """Students of any kind taking ``course``."""
    return _lubm(spark, data_dir, [_ub("?x", "takesCourse", course), _a("?x", "Student")], ["x"])


def lubm_q11(spark: SparkSession, data_dir: str, univ: str = "http://u0.example.org") -> DataFrame:
    """Research groups anywhere under ``univ``."""
    return _lubm(spark, data_dir, [_ub("?x", "subOrganizationOf", univ),
                                   _a("?x", "ResearchGroup")], ["x"])


def lubm_q12(spark: SparkSession, data_dir: str, univ: str = "http://u0.example.org") -> DataFrame:
    """Department chairs and their departments within ``univ``."""
    return _lubm(spark, data_dir, [
        _ub("?y", "subOrganizationOf", univ), _a("?y", "Department"),
        _ub("?x", "worksFor", "?y"), _a("?x", "Chair")], ["x", "y"])


def lubm_q13(spark: SparkSession, data_dir: str, univ: str = "http://u0.example.org") -> DataFrame:
    """Persons holding any degree from ``univ``."""
    return _lubm(spark, data_dir, [_ub(univ, "hasAlumnus", "?x"), _a("?x", "Person")], ["x"])


def lubm_q14(spark: SparkSession, data_dir: str) -> DataFrame:
    """All undergraduate students."""
    return _lubm(spark, data_dir, [_a("?x", "UndergraduateStudent")], ["x"])


def entailed_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instances per class in the entailed graph: distinct subjects typed
    with each class, stated or implied, and how many of them are stated."""
    full = entailed_graph(spark, data_dir)
    stated = load_graph(spark, data_dir).filter(F.col("p") == G.RDF_TYPE) \
        .select("s", F.col("o").alias("cls"), F.lit(True).alias("_stated")).distinct()
    types = full.filter((F.col("p") == G.RDF_TYPE) & (F.col("o_kind") == "iri")) \
        .select("s", F.col("o").alias("cls")).distinct()
    return (types.join(stated, ["s", "cls"], "left").groupBy("cls")
            .agg(F.count(F.lit(1)).alias("instances"),
                 F.count_if(F.col("_stated").isNotNull()).alias("stated")))


def supply_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five questions to the supply-chain graph, as (``query``, ``x``): customers; those of
    whose locations one ships to an invalid address; those that are marked invalid
    themselves; employees; persons.

    Only stated triples count, and the status is the plain text ``false``."""
    graph = cut_lineage(parse_graph(spread(read_table(spark, data_dir, "supply_chain_lines")))[0])

    def a(kind: str) -> tuple[str, str, str]:
        return ("?x", G.RDF_TYPE, SCM + kind)

    invalid = SCM + "hasShippingValidityStatus"
    questions = {
        "customers": [a("Customer")],
        "invalid_shipping_by_path": [("?s", invalid, '"false"'), ("?l", SCM + "hasShipping", "?s"),
                                     ("?b", SCM + "hasLocation", "?l"), ("?x", SCM + "hasBusinessUnit", "?b"),
                                     a("Customer")],
        "invalid_shipping_by_property": [("?x", invalid, '"false"'), a("Customer")],
        "employees": [a("Employee")],
        "persons": [a("Person")],
    }
    found = [G.match_patterns(graph, patterns, ["x"]).select(F.lit(name).alias("query"), "x")
             for name, patterns in questions.items()]
    return functools.reduce(DataFrame.unionByName, found)


# ------------------------------------------------------------------ tables as triples

def orders_to_triples(spark: SparkSession, data_dir: str, base: str = ORDERS_BASE) -> DataFrame:
    """Order rows as triples: a type triple and one typed literal per non-NULL cell."""
    orders = read_table(spark, data_dir, "orders")
    return G.table_to_triples(orders, "o_orderkey", base, "Order").select(
        "s", "p", "o", "o_kind", "datatype")


def purchase_order_lookup(spark: SparkSession, data_dir: str,
                          base: str = "http://data.example.org/purchase_orders/") -> DataFrame:
    """Urgent orders of machinery customers, answered over row triples.

    Orders joined to their customers become row triples; a star of four
    patterns on the row subject (order key, total price, segment, priority)
    answers the question in one grouped pass, and the bindings are cast back to
    their column types.  An order with no price keeps a NULL.
    """
    orders = read_table(spark, data_dir, "orders")
    customer = read_table(spark, data_dir, "customer")
    rows = orders.join(customer, orders.o_custkey == customer.c_custkey)
    triples = G.table_to_triples(rows, "o_orderkey", base, "PurchaseOrder")
    found = G.match_star(triples, {base + "c_mktsegment": '"MACHINERY"', base + "o_orderpriority": '"1-URGENT"',
                                   base + "o_orderkey": "?k"}, {base + "o_totalprice": "?t"})
    return found.select(F.col("k").cast("bigint").alias("o_orderkey"),
                        F.col("t").cast("double").alias("o_totalprice"))


# ------------------------------------------------------------------ checking SQL

PURCHASE_ORDER_LOOKUP_SQL = (
    "SELECT o_orderkey, o_totalprice FROM orders JOIN customer ON o_custkey = c_custkey "
    "WHERE c_mktsegment = 'MACHINERY' AND o_orderpriority = '1-URGENT'")

# Parsed statements of rdf_lines, with blank nodes scoped by file; literal
# escapes beyond \\" \\\\ \\n \\r \\t are not decoded here.
NTRIPLES_CTE = r"""parsed AS (
  SELECT file_name, regexp_extract(line, '^[ \t]*(?:<([^<>"{}|^`\\\s]*)>|_:([A-Za-z0-9_][A-Za-z0-9_.\-]*?))[ \t]+<([^<>"{}|^`\\\s]*)>[ \t]+(?:<([^<>"{}|^`\\\s]*)>|_:([A-Za-z0-9_][A-Za-z0-9_.\-]*?)|"((?:[^"\\\n\r]|\\["\\nrt]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^<>"{}|^`\\\s]*)>)?)[ \t]*\.[ \t]*$', ['si','sb','p','oi','ob','lit','lang','dt']) AS m
  FROM rdf_lines),
triples AS (
  SELECT DISTINCT
    CASE WHEN m.si <> '' THEN m.si ELSE '_:' || file_name || '/' || m.sb END AS s,
    m.p AS p,
    CASE WHEN m.oi <> '' THEN m.oi WHEN m.ob <> '' THEN '_:' || file_name || '/' || m.ob
         ELSE replace(replace(replace(replace(replace(replace(m.lit, '\\', chr(1)), '\"', '"'),
              '\n', chr(10)), '\r', chr(13)), '\t', chr(9)), chr(1), '\') END AS o,
    CASE WHEN m.oi <> '' THEN 'iri' WHEN m.ob <> '' THEN 'bnode' ELSE 'literal' END AS o_kind,
    CASE WHEN m.oi = '' AND m.ob = '' AND m.dt <> '' THEN m.dt END AS datatype,
    CASE WHEN m.oi = '' AND m.ob = '' AND m.lang <> '' THEN m.lang END AS lang
  FROM parsed WHERE m.p <> '')"""

LOAD_NTRIPLES_SQL = f"WITH {NTRIPLES_CTE} SELECT s, p, o, o_kind, datatype, lang FROM triples"

DESCRIBE_GRAPH_SUBJECT_SQL = (
    f"WITH {NTRIPLES_CTE} SELECT p, o, o_kind, datatype, lang FROM triples "
    "WHERE s = 'http://u0.example.org/dept0'")

_XSD = "http://www.w3.org/2001/XMLSchema#"
ORDERS_TO_TRIPLES_SQL = (
    "WITH o AS (SELECT *, 'http://data.example.org/orders/row_' || o_orderkey AS s FROM orders) "
    "SELECT s, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', "
    "'http://data.example.org/orders/Order', 'iri', NULL FROM o UNION ALL " + " UNION ALL ".join(
        f"SELECT s, 'http://data.example.org/orders/{c}', {expr}, 'literal', '{_XSD}{t}' "
        f"FROM o WHERE {c} IS NOT NULL"
        for c, expr, t in [
            ("o_orderkey", "CAST(o_orderkey AS VARCHAR)", "long"),
            ("o_custkey", "CAST(o_custkey AS VARCHAR)", "long"),
            ("o_orderstatus", "o_orderstatus", "string"),
            ("o_totalprice", "CAST(o_totalprice AS VARCHAR)", "double"),
            ("o_orderdate", "strftime(o_orderdate, '%Y-%m-%dT%H:%M:%S')", "dateTime"),
            ("o_orderpriority", "o_orderpriority", "string"),
        ]))

_TERM_S = "CASE WHEN starts_with(s, '_:') THEN '_:b' || substr(md5(s), 1, 16) ELSE '<' || s || '>' END"
EXPORT_NTRIPLES_SQL = (
    f"WITH {NTRIPLES_CTE} SELECT {_TERM_S} || ' <' || p || '> ' || CASE "
    "WHEN o_kind = 'bnode' THEN '_:b' || substr(md5(o), 1, 16) WHEN o_kind = 'iri' THEN "
    "'<' || o || '>' ELSE '\"' || replace(replace(replace(replace(o, '\\', '\\\\'), '\"', "
    "'\\\"'), chr(10), '\\n'), chr(13), '\\r') || '\"' || CASE WHEN lang IS NOT NULL THEN "
    "'@' || lang WHEN datatype IS NOT NULL THEN '^^<' || datatype || '>' ELSE '' END END "
    "|| ' .' AS line FROM triples")
