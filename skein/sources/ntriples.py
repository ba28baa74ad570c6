"""Bulk loading and writing of N-Triples as a distributed triples table.

A graph is a DataFrame ``(s, p, o, o_kind, datatype, lang)``: IRIs without
angle brackets, literal text decoded, blank nodes scoped to their source file
as ``_:<file>/<label>``.  Each input line is matched by one regular
expression inside the JVM; literal escapes are decoded with built-in array
functions, so nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.sources.turtle import load_turtle, parse_turtle

TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "datatype", "lang"]

_IRI = r"<([^<>\"{}|^`\\\s]*)>"
_BNODE = r"_:([A-Za-z0-9_][A-Za-z0-9_.\-]*?)"
# Possessive repeats match in a loop; others recurse for each character and
# overflow the stack on long literals.
_LITERAL = (r"\"((?:[^\"\\\n\r]++|\\[\"\\nrt]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*+)\""
            r"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^" + _IRI + ")?")
# Groups: 1 subject IRI, 2 subject blank label, 3 predicate, 4 object IRI,
# 5 object blank label, 6 literal body, 7 language tag, 8 datatype IRI.
STATEMENT_RE = (r"^[ \t]*(?:" + _IRI + "|" + _BNODE + r")[ \t]+" + _IRI + r"[ \t]+(?:"
                + _IRI + "|" + _BNODE + "|" + _LITERAL + r")[ \t]*\.[ \t]*$")

_TOKEN_RE = r"\\U[0-9A-Fa-f]{8}|\\u[0-9A-Fa-f]{4}|\\.|[^\\]+"


def decode_literal(body: Column) -> Column:
    """Decode N-Triples string escapes (\\" \\\\ \\n \\r \\t \\uXXXX \\UXXXXXXXX).

    The text is cut into escape and plain tokens; each escape becomes its
    character (code points through UTF-32 decoding), and the tokens are joined
    again.  Literals without a backslash are returned as they are.
    """
    tokens = F.regexp_extract_all(body, F.lit(_TOKEN_RE), 0)

    def one(t: Column) -> Column:
        hexdigits = F.lpad(F.substring(t, 3, 8), 8, "0")
        return (F.when(t.startswith("\\u") | t.startswith("\\U"),
                       F.decode(F.unhex(hexdigits), "UTF-32"))
                .when(t == "\\n", F.lit("\n")).when(t == "\\r", F.lit("\r"))
                .when(t == "\\t", F.lit("\t"))
                .when(t.startswith("\\"), F.substring(t, 2, 1))
                .otherwise(t))

    return F.when(body.contains("\\"), F.array_join(F.transform(tokens, one), "")) \
        .otherwise(body)


def parse_ntriples(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                   line_col: str = "line") -> DataFrame:
    """Parse lines into triple columns plus ``reject`` (true for a malformed
    statement line).  Blank and comment lines are dropped."""
    text = F.col(line_col)
    body = F.trim(text, F.lit(" \t"))
    content = lines.filter((body != "") & ~body.startswith("#"))

    # One match finds all groups; none of them can hold a line feed.
    groups = F.split(F.regexp_replace(text, STATEMENT_RE, "\n".join(f"${i}" for i in range(1, 9))), "\n", -1)

    def g(i: int) -> Column:
        return F.coalesce(F.get(groups, i - 1), F.lit(""))

    ok = text.rlike(STATEMENT_RE)
    file_scope = F.concat(F.lit("_:"), F.col(file_col), F.lit("/"))
    s = F.when(g(1) != "", g(1)).otherwise(F.concat(file_scope, g(2)))
    o_kind = (F.when(g(4) != "", F.lit("iri")).when(g(5) != "", F.lit("bnode"))
              .otherwise(F.lit("literal")))
    o = (F.when(o_kind == "iri", g(4)).when(o_kind == "bnode", F.concat(file_scope, g(5)))
         .otherwise(decode_literal(g(6))))
    literal = o_kind == "literal"
    datatype = F.when(literal & (g(8) != ""), g(8))
    lang = F.when(literal & (g(7) != ""), g(7))
    return content.select(F.col(file_col), F.col(line_no_col), text.alias("line"),
                          (~ok).alias("reject"),
                          s.alias("s"), g(3).alias("p"), o.alias("o"), o_kind.alias("o_kind"),
                          datatype.alias("datatype"), lang.alias("lang"))


def load_ntriples(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct triples and the quarantine of malformed lines."""
    parsed = parse_ntriples(lines)
    triples = parsed.filter(~F.col("reject")).select(*TRIPLE_COLUMNS).distinct()
    rejects = parsed.filter(F.col("reject")).select(
        "file_name", "line_no", F.lit("malformed statement").alias("reason"), "line")
    return triples, rejects


def _escape(c: Column) -> Column:
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit('"'), F.lit('\\"'))
    c = F.replace(c, F.lit("\n"), F.lit("\\n"))
    return F.replace(c, F.lit("\r"), F.lit("\\r"))


def _term(value: Column, kind: Column) -> Column:
    return (F.when(kind == "bnode",
                   F.concat(F.lit("_:b"), F.substring(F.md5(value), 1, 16)))
            .otherwise(F.concat(F.lit("<"), value, F.lit(">"))))


def ntriples_lines(triples: DataFrame) -> DataFrame:
    """One canonical N-Triples line per triple.

    Blank nodes are renamed to ``_:b`` + 16 hex digits of the MD5 of their
    scoped id, so that labels are file-independent and stable.
    """
    s_kind = F.when(F.col("s").startswith("_:"), "bnode").otherwise("iri")
    literal = F.concat(
        F.lit('"'), _escape(F.col("o")), F.lit('"'),
        F.when(F.col("lang").isNotNull(), F.concat(F.lit("@"), F.col("lang")))
        .when(F.col("datatype").isNotNull(), F.concat(F.lit("^^<"), F.col("datatype"), F.lit(">")))
        .otherwise(F.lit("")))
    obj = F.when(F.col("o_kind") == "literal", literal).otherwise(_term(F.col("o"), F.col("o_kind")))
    return triples.select(F.concat_ws(" ", _term(F.col("s"), s_kind),
                                      F.concat(F.lit("<"), F.col("p"), F.lit(">")), obj,
                                      F.lit(".")).alias("line"))


def turtle_blocks(triples: DataFrame) -> DataFrame:
    """Turtle text, one block per subject: ``s p1 o1 ; p2 o2 .``.

    Statements are grouped by subject with a sorted aggregate, so each block
    is built where its subject's statements land after one shuffle.
    """
    lines = ntriples_lines(triples.select("s", "p", "o", "o_kind", "datatype", "lang"))
    parts = lines.select(
        F.regexp_extract("line", r"^(\S+) ", 1).alias("subj"),
        F.regexp_extract("line", r"^\S+ (.*) \.$", 1).alias("po"))
    return (parts.groupBy("subj")
            .agg(F.array_join(F.array_sort(F.collect_list("po")), " ;\n    ").alias("_b"))
            .select(F.concat(F.col("subj"), F.lit(" "), F.col("_b"), F.lit(" .")).alias("block")))


def convert_rdf(spark, src: str, in_format: str, out_format: str, dst: str,
                prefixes: dict[str, str] | None = None) -> DataFrame:
    """Convert a graph dump from N-Triples, flat Turtle or flat RDF/XML to
    N-Triples or Turtle; unknown format names are rejected, never
    defaulted."""
    if in_format == "ntriples":
        lines = spark.read.text(src).select(F.col("_metadata.file_path").alias("file_name"),
                                            F.monotonically_increasing_id().alias("line_no"),
                                            F.col("value").alias("line"))
        triples, _ = load_ntriples(lines)
    elif in_format == "turtle":
        triples = read_turtle_flat(spark, src)
    elif in_format == "rdfxml":
        triples = read_rdfxml_flat(spark, src, prefixes)
    else:
        raise ValueError(f"unknown input format {in_format!r}")
    if out_format == "ntriples":
        out = ntriples_lines(triples)
    elif out_format == "turtle":
        out = turtle_blocks(triples).withColumnRenamed("block", "line")
    else:
        raise ValueError(f"unknown output format {out_format!r}")
    out.write.mode("overwrite").text(dst)
    return out


def read_turtle_flat(spark, paths) -> DataFrame:
    """The triples of Turtle files; damaged statements are skipped."""
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_name"),
                                          F.monotonically_increasing_id().alias("line_no"),
                                          F.col("value").alias("line"))
    return load_turtle(parse_turtle(lines))[0]


# ------------------------------------------------------------------ flat RDF/XML

STANDARD_PREFIXES = {
    "rdf": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs": "http://www.w3.org/2000/01/rdf-schema#",
    "owl": "http://www.w3.org/2002/07/owl#",
    "xsd": "http://www.w3.org/2001/XMLSchema#",
}


def _one_arg(fn, pred, dtype):
    return lambda x: fn(pred, x, dtype)


def read_rdfxml_flat(spark, paths, prefixes: dict[str, str] | None = None) -> DataFrame:
    """Load RDF/XML made of flat ``rdf:Description`` records.

    The built-in XML source splits files into records; each property
    element becomes one statement (``rdf:resource`` gives an IRI object,
    ``rdf:datatype`` and ``xml:lang`` type a literal; repeated elements give
    several statements).  Element prefixes resolve through ``prefixes`` (the
    standard four are known).  Only the inferred schema is read on the
    driver; the unpivot is one ``inline`` per record.
    """
    from pyspark.sql.types import ArrayType, StructType
    ns = {**STANDARD_PREFIXES, **(prefixes or {})}
    df = (spark.read.format("xml").option("rowTag", "rdf:Description")
          .option("inferSchema", "false").load(paths))
    subject = (F.when(F.col("`_rdf:about`").isNotNull(), F.col("`_rdf:about`"))
               if "_rdf:about" in df.columns else F.lit(None).cast("string"))
    if "_rdf:nodeID" in df.columns:
        subject = F.coalesce(subject, F.concat(F.lit("_:"), F.col("_metadata.file_path"),
                                               F.lit("/"), F.col("`_rdf:nodeID`")))
    stmt_type = "struct<p:string,v:string,r:string,dt:string,lang:string>"

    def entry(pred: str, v, dtype) -> Column:
        if isinstance(dtype, StructType):
            names = dtype.fieldNames()

            def fld(n: str) -> Column:
                return v[n] if n in names else F.lit(None).cast("string")
            return F.struct(F.lit(pred).alias("p"), fld("_VALUE").alias("v"),
                            fld("_rdf:resource").alias("r"), fld("_rdf:datatype").alias("dt"),
                            fld("_xml:lang").alias("lang"))
        return F.struct(F.lit(pred).alias("p"), v.cast("string").alias("v"),
                        F.lit(None).cast("string").alias("r"),
                        F.lit(None).cast("string").alias("dt"),
                        F.lit(None).cast("string").alias("lang"))

    parts = []
    for field in df.schema.fields:
        name = field.name
        if name.startswith("_") or ":" not in name:
            continue
        prefix, local = name.split(":", 1)
        if prefix not in ns:
            raise ValueError(f"unknown prefix {prefix!r} in element {name!r}")
        pred = ns[prefix] + local
        c = F.col(f"`{name}`")
        if isinstance(field.dataType, ArrayType):
            et = field.dataType.elementType
            parts.append(F.transform(c, _one_arg(entry, pred, et)))
        else:
            parts.append(F.when(c.isNotNull(), F.array(entry(pred, c, field.dataType))))
    empty = F.array().cast(f"array<{stmt_type}>")
    stmts = F.flatten(F.array(*[F.coalesce(p, empty) for p in parts])) if parts else empty
    rows = df.select(subject.alias("s"), F.inline(stmts))
    is_iri = F.col("r").isNotNull()
    return rows.select(
        "s", "p", F.when(is_iri, F.col("r")).otherwise(F.coalesce("v", F.lit(""))).alias("o"),
        F.when(is_iri, F.lit("iri")).otherwise(F.lit("literal")).alias("o_kind"),
        F.when(~is_iri, F.col("dt")).alias("datatype"),
        F.when(~is_iri, F.col("lang")).alias("lang")).distinct()
