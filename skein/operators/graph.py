"""Reasoning and pattern matching over a triples table.

A graph is a DataFrame ``(s, p, o, o_kind, datatype, lang)`` of distinct
statements.  Every rule is a join between instance statements and a small
schema table taken from the vocabulary (subclass pairs, property pairs,
inverse pairs, transitive properties, class definitions).  Schema tables are
closed with iterative joins and broadcast only after their size is checked.

:func:`entail` applies the rules together until nothing new appears.  It is
semi-naive: each round applies the one-fact rules only to the statements that
are new in that round and joins new statements of a transitive property to
both sides of the old ones.  Only each round's new statements are written to
the shared checkpoint folder; the graph is the union of those pieces, so the
plan never grows beyond one scan per round and nothing is rewritten.  It raises instead of returning part of the
result when the round limit is reached.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import cut_lineage

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"

RDF_TYPE = RDF + "type"
RDF_FIRST = RDF + "first"
RDF_REST = RDF + "rest"
SUBCLASS = RDFS + "subClassOf"
SUBPROPERTY = RDFS + "subPropertyOf"
DOMAIN = RDFS + "domain"
RANGE = RDFS + "range"
INVERSE = OWL + "inverseOf"
SAME_AS = OWL + "sameAs"
TRANSITIVE = OWL + "TransitiveProperty"
EQUIVALENT_CLASS = OWL + "equivalentClass"
INTERSECTION = OWL + "intersectionOf"
ON_PROPERTY = OWL + "onProperty"
SOME_VALUES = OWL + "someValuesFrom"

COLUMNS = ["s", "p", "o", "o_kind", "datatype", "lang"]
SCHEMA_BROADCAST_ROWS = 100_000


class RoundLimitError(RuntimeError):
    """Raised when a fixpoint does not converge within the allowed rounds."""


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a schema table whose row count is within the limit."""
    return F.broadcast(df) if df.count() <= SCHEMA_BROADCAST_ROWS else df


def _kind_of(term: Column) -> Column:
    return F.when(term.startswith("_:"), F.lit("bnode")).otherwise(F.lit("iri"))


def resource_triple(s: Column, p: Column, o: Column) -> list[Column]:
    """Columns of a statement whose object is an IRI or blank node."""
    return [s.alias("s"), p.alias("p"), o.alias("o"), _kind_of(o).alias("o_kind"),
            F.lit(None).cast("string").alias("datatype"), F.lit(None).cast("string").alias("lang")]


def type_triples(subject: Column, cls: Column) -> list[Column]:
    return resource_triple(subject, F.lit(RDF_TYPE), cls)


def minus(new: DataFrame, graph: DataFrame) -> DataFrame:
    """Distinct rows of ``new`` that are not statements of ``graph``
    (compared on all six columns, NULLs equal)."""
    cond = [new[c].eqNullSafe(graph[c]) for c in COLUMNS]
    return new.select(*COLUMNS).distinct().join(graph.select(*COLUMNS), cond, "left_anti")


def _edges(graph: DataFrame, predicate: str) -> DataFrame:
    return graph.filter((F.col("p") == predicate) & (F.col("o_kind") != "literal")) \
        .select(F.col("s").alias("a"), F.col("o").alias("b"))


def transitive_closure(edges: DataFrame, max_rounds: int = 100,
                       key: Sequence[str] = ()) -> DataFrame:
    """All pairs (a, b) connected by a path of one or more edges.

    ``edges`` has columns ``a``, ``b`` and optional ``key`` columns; paths
    only follow edges with equal keys.  Semi-naive path doubling: the pairs
    found in the last round are joined with the closure so far on both sides,
    so a chain of length d closes in about log2(d) rounds, and only pairs not
    yet known go on.  A cycle gives every node on it a pair with itself.
    Each round's new pairs are checkpointed; the closure is their union.
    """
    key = list(key)
    cols = [*key, "a", "b"]
    closure = cut_lineage(edges.select(*cols).distinct())
    delta = closure

    def renamed(df: DataFrame, tag: str) -> DataFrame:
        return df.select(*[F.col(k).alias(f"_{tag}_{k}") for k in key],
                         F.col("a").alias(f"_{tag}a"), F.col("b").alias(f"_{tag}b"))

    for _ in range(max_rounds):
        d, c = renamed(delta, "d"), renamed(closure, "c")
        same = [F.col(f"_d_{k}") == F.col(f"_c_{k}") for k in key]
        right = d.join(c, [F.col("_db") == F.col("_ca"), *same]).select(
            *[F.col(f"_d_{k}").alias(k) for k in key], F.col("_da").alias("a"),
            F.col("_cb").alias("b"))
        left = c.join(d, [F.col("_cb") == F.col("_da"), *same]).select(
            *[F.col(f"_d_{k}").alias(k) for k in key], F.col("_ca").alias("a"),
            F.col("_db").alias("b"))
        step = right.unionByName(left).distinct()
        fresh = cut_lineage(step.join(closure, cols, "left_anti"))
        if fresh.isEmpty():
            return closure
        closure = closure.unionByName(fresh)
        delta = fresh
    raise RoundLimitError(f"transitive closure did not converge in {max_rounds} rounds")


def transitive_rule(graph: DataFrame, schema: "Schema", max_rounds: int = 100) -> DataFrame:
    """Closure of every transitive property over IRI and blank-node objects."""
    props = schema.transitive.withColumnRenamed("prop", "p")
    edges = (graph.filter(F.col("o_kind") != "literal").join(props, "p")
             .select("p", F.col("s").alias("a"), F.col("o").alias("b")))
    closed = transitive_closure(edges, max_rounds, key=["p"])
    return closed.select(*resource_triple(F.col("a"), F.col("p"), F.col("b")))


@dataclass
class Schema:
    """Schema tables read from a graph's vocabulary statements."""

    subclass: DataFrame          # (a, b): a is a (transitive) subclass of b
    subproperty: DataFrame       # (a, b): a is a (transitive) sub-property of b
    inverse: DataFrame           # (a, b): a is an inverse of b, both directions
    transitive: DataFrame        # (prop)
    domain: DataFrame            # (prop, cls)
    range: DataFrame             # (prop, cls)
    definitions: DataFrame       # (cls, base, prop, filler)
    extra: dict = field(default_factory=dict)


def class_definitions(graph: DataFrame) -> DataFrame:
    """(class, base, property, filler) from ``C owl:equivalentClass [
    owl:intersectionOf (base [owl:onProperty P; owl:someValuesFrom F])]``.

    The list is walked with joins over ``rdf:first``/``rdf:rest``; members
    that are IRIs are bases and members with ``owl:onProperty`` are
    restrictions.
    """
    def pairs(pred: str, a: str, b: str) -> DataFrame:
        return graph.filter(F.col("p") == pred).select(F.col("s").alias(a), F.col("o").alias(b))

    eq = pairs(EQUIVALENT_CLASS, "cls", "x")
    inter = pairs(INTERSECTION, "x", "node")
    first = pairs(RDF_FIRST, "node", "member")
    rest = pairs(RDF_REST, "node", "next")
    # List cells reachable from each intersection head (lists are short).
    cells = eq.join(inter, "x").select("cls", "node")
    frontier, all_cells = cells, cells
    for _ in range(100):
        frontier = frontier.join(rest, "node").select("cls", F.col("next").alias("node")) \
            .filter(F.col("node") != RDF + "nil")
        if frontier.isEmpty():
            break
        all_cells = all_cells.unionByName(frontier)
    else:
        raise RoundLimitError("class definition lists longer than 100 cells")
    members = all_cells.join(first, "node").select("cls", "member")
    bases = members.filter(~F.col("member").startswith("_:")).select(
        "cls", F.col("member").alias("base"))
    restr = (members.join(pairs(ON_PROPERTY, "member", "prop"), "member")
             .join(pairs(SOME_VALUES, "member", "filler"), "member")
             .select("cls", "prop", "filler"))
    return bases.join(restr, "cls").distinct()


def read_schema(graph: DataFrame, max_rounds: int = 100) -> Schema:
    """Schema tables, each checkpointed once and marked for broadcast once
    its row count is known to be within the limit."""
    inv = graph.filter(F.col("p") == INVERSE).select(F.col("s").alias("a"), F.col("o").alias("b"))

    def fixed(df: DataFrame) -> DataFrame:
        return _small(cut_lineage(df))

    # Both hierarchies are closed in one keyed fixpoint.
    hierarchy = (graph.filter(F.col("p").isin(SUBCLASS, SUBPROPERTY) & (F.col("o_kind") != "literal"))
                 .select("p", F.col("s").alias("a"), F.col("o").alias("b")))
    closed = cut_lineage(transitive_closure(hierarchy, max_rounds, key=["p"]))
    return Schema(
        subclass=_small(closed.filter(F.col("p") == SUBCLASS).select("a", "b")),
        subproperty=_small(closed.filter(F.col("p") == SUBPROPERTY).select("a", "b")),
        inverse=fixed(inv.unionByName(inv.select(F.col("b").alias("a"), F.col("a").alias("b")))
                      .distinct()),
        transitive=fixed(graph.filter((F.col("p") == RDF_TYPE) & (F.col("o") == TRANSITIVE))
                         .select(F.col("s").alias("prop")).distinct()),
        domain=fixed(graph.filter(F.col("p") == DOMAIN)
                     .select(F.col("s").alias("prop"), F.col("o").alias("cls")).distinct()),
        range=fixed(graph.filter(F.col("p") == RANGE)
                    .select(F.col("s").alias("prop"), F.col("o").alias("cls")).distinct()),
        definitions=fixed(class_definitions(graph)),
    )


# ------------------------------------------------------------------ one-step rules

def subclass_rule(facts: DataFrame, schema: Schema, with_schema: bool = True) -> DataFrame:
    """(x type C), C below D gives (x type D); also the closed subclass pairs."""
    types = facts.filter(F.col("p") == RDF_TYPE).select("s", F.col("o").alias("a"))
    up = types.join(schema.subclass, "a").select(*type_triples(F.col("s"), F.col("b")))
    if not with_schema:
        return up
    closed = schema.subclass.select(*resource_triple(F.col("a"), F.lit(SUBCLASS), F.col("b")))
    return up.unionByName(closed)


def subproperty_rule(facts: DataFrame, schema: Schema, with_schema: bool = True) -> DataFrame:
    """(s P o), P below Q gives (s Q o); also the closed sub-property pairs."""
    up = (facts.join(schema.subproperty.withColumnRenamed("a", "p"), "p")
          .select("s", F.col("b").alias("p"), "o", "o_kind", "datatype", "lang"))
    if not with_schema:
        return up
    closed = schema.subproperty.select(*resource_triple(F.col("a"), F.lit(SUBPROPERTY),
                                                        F.col("b")))
    return up.unionByName(closed)


def inverse_rule(facts: DataFrame, schema: Schema) -> DataFrame:
    """(s P o), P inverse of Q, o not a literal gives (o Q s)."""
    res = facts.filter(F.col("o_kind") != "literal")
    return (res.join(schema.inverse.withColumnRenamed("a", "p"), "p")
            .select(*resource_triple(F.col("o"), F.col("b"), F.col("s"))))


def domain_range_rule(facts: DataFrame, schema: Schema) -> DataFrame:
    dom = (facts.join(schema.domain.withColumnRenamed("prop", "p"), "p")
           .select(*type_triples(F.col("s"), F.col("cls"))))
    rng = (facts.filter(F.col("o_kind") != "literal")
           .join(schema.range.withColumnRenamed("prop", "p"), "p")
           .select(*type_triples(F.col("o"), F.col("cls"))))
    return dom.unionByName(rng)


def defined_class_rule(facts: DataFrame, schema: Schema) -> DataFrame:
    """x gets class C when (x type base), (x P y) and (y type filler) hold for
    a definition (C, base, P, filler); a stated member of C gets the base."""
    d = schema.definitions
    types = facts.filter(F.col("p") == RDF_TYPE).select(F.col("s").alias("x"),
                                                        F.col("o").alias("t"))
    links = (facts.filter(F.col("o_kind") != "literal")
             .join(d.select(F.col("prop").alias("p"), "filler", "base", "cls"), "p")
             .select(F.col("s").alias("x"), F.col("o").alias("y"), "filler", "base", "cls"))
    has_base = links.join(types.withColumnRenamed("t", "base"), ["x", "base"], "left_semi")
    filled = has_base.join(types.select(F.col("x").alias("y"), F.col("t").alias("filler")),
                           ["y", "filler"], "left_semi")
    members = filled.select(*type_triples(F.col("x"), F.col("cls")))
    stated = (types.join(d.select(F.col("cls").alias("t"), "base"), "t")
              .select(*type_triples(F.col("x"), F.col("base"))))
    return members.unionByName(stated)


def transitive_step(delta: DataFrame, graph: DataFrame, schema: Schema) -> DataFrame:
    """New (a P c) from a new (a P b) followed by a known (b P c), or a known
    (a P b) followed by a new (b P c), for each transitive P."""
    props = schema.transitive.withColumnRenamed("prop", "p")
    d = delta.filter(F.col("o_kind") != "literal").join(props, "p").select(
        F.col("s").alias("ds"), F.col("p").alias("dp"), F.col("o").alias("do"))
    g = graph.filter(F.col("o_kind") != "literal").join(props, "p").select(
        F.col("s").alias("gs"), F.col("p").alias("gp"), F.col("o").alias("go"))
    right = (d.join(g, (F.col("do") == F.col("gs")) & (F.col("dp") == F.col("gp")))
             .select(*resource_triple(F.col("ds"), F.col("dp"), F.col("go"))))
    left = (g.join(d, (F.col("go") == F.col("ds")) & (F.col("dp") == F.col("gp")))
            .select(*resource_triple(F.col("gs"), F.col("gp"), F.col("do"))))
    return right.unionByName(left)


def alias_groups(graph: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(member, group) for every IRI in an ``owl:sameAs`` component.

    Each round takes the smallest label among a node's neighbours, then
    jumps to the label of that label (pointer jumping), so the number of
    rounds grows with the logarithm of a component's diameter rather than
    the diameter itself.  Each round's labels are checkpointed.
    """
    e = graph.filter((F.col("p") == SAME_AS) & (F.col("o_kind") == "iri")
                     & ~F.col("s").startswith("_:")).select(F.col("s").alias("a"),
                                                            F.col("o").alias("b"))
    und = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    und = cut_lineage(und)
    labels = cut_lineage(und.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("g")))
    for _ in range(max_rounds):
        via_edge = (und.join(labels.select(F.col("a").alias("b"), F.col("g").alias("gb")), "b")
                    .groupBy("a").agg(F.min("gb").alias("gn")))
        step = labels.join(via_edge, "a", "left").select(
            "a", F.least("g", F.coalesce("gn", "g")).alias("g"))
        jump = step.join(step.select(F.col("a").alias("g"), F.col("g").alias("gg")), "g", "left")
        nxt = cut_lineage(jump.select("a", F.least("g", F.coalesce("gg", "g")).alias("g")))
        changed = nxt.join(labels.withColumnRenamed("g", "old"), "a") \
            .filter(F.col("g") != F.col("old"))
        if changed.isEmpty():
            return labels.select(F.col("a").alias("member"), F.col("g").alias("group"))
        labels = nxt
    raise RoundLimitError(f"sameAs components did not converge in {max_rounds} rounds")


def same_as_rule(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of distinct aliases, and every statement copied to every alias of
    its subject and of its IRI object (no ``x sameAs x`` rows)."""
    m = groups.select(F.col("member"), F.col("group").alias("_gm"))
    n = groups.select(F.col("member").alias("peer"), F.col("group").alias("_gn"))
    peers = m.join(n, F.col("_gm") == F.col("_gn")).select("member", "peer")
    pairs = peers.filter(F.col("member") != F.col("peer")).select(
        *resource_triple(F.col("member"), F.lit(SAME_AS), F.col("peer")))
    subj = (facts.join(peers.withColumnRenamed("member", "s"), "s", "left")
            .select(F.coalesce("peer", "s").alias("s"), "p", "o", "o_kind", "datatype", "lang"))
    obj_peers = peers.withColumnRenamed("member", "o").withColumnRenamed("peer", "o_peer")
    both = (subj.join(obj_peers, "o", "left")
            .select("s", "p",
                    F.when(F.col("o_kind") == "iri", F.coalesce("o_peer", "o"))
                    .otherwise(F.col("o")).alias("o"),
                    "o_kind", "datatype", "lang"))
    copies = both.filter(~((F.col("p") == SAME_AS) & (F.col("s") == F.col("o"))))
    return copies.unionByName(pairs)


# ------------------------------------------------------------------ fixpoint

RULES = ("subclass", "subproperty", "inverse", "transitive", "same_as", "defined_class")


def _derives_aliases(schema: Schema) -> bool:
    """Whether the sub-property or inverse rules can add sameAs statements."""
    return (not schema.subproperty.filter(F.col("b") == SAME_AS).isEmpty()
            or not schema.inverse.filter(F.col("b") == SAME_AS).isEmpty())


def _extends_schema(fresh: DataFrame, schema: Schema) -> bool:
    """Whether new statements say something of classes or properties that isn't known."""
    known = (schema.subclass.select(F.lit(SUBCLASS).alias("p"), F.col("a").alias("s"), F.col("b").alias("o"))
             .unionByName(schema.subproperty.select(F.lit(SUBPROPERTY).alias("p"), F.col("a").alias("s"),
                                                    F.col("b").alias("o")))
             .unionByName(schema.inverse.select(F.lit(INVERSE).alias("p"), F.col("a").alias("s"),
                                                F.col("b").alias("o"))))
    says = fresh.filter(F.col("p").isin(SUBCLASS, SUBPROPERTY, INVERSE, DOMAIN, RANGE, EQUIVALENT_CLASS, INTERSECTION,
                                        ON_PROPERTY, SOME_VALUES, RDF_FIRST, RDF_REST)
                        | (F.col("p") == RDF_TYPE) & (F.col("o") == TRANSITIVE))
    return not says.join(known, ["p", "s", "o"], "left_anti").isEmpty()


def entail(graph: DataFrame, rules: Sequence[str] = RULES, domain_range: bool = False,
           max_rounds: int = 100) -> DataFrame:
    """The graph plus everything the rules imply, applied together.

    Each round derives from the statements new in the previous round (for
    rules that read one statement) or from the whole graph (for the class
    definitions and transitive joins), keeps what is not yet known, and adds
    it.  Stops when a round adds nothing; raises at ``max_rounds``.
    """
    rules = set(rules) | ({"domain_range"} if domain_range else set())
    g = cut_lineage(graph.select(*COLUMNS).distinct())
    schema = read_schema(g, max_rounds)
    groups = alias_groups(g, max_rounds) if "same_as" in rules else None
    # Only the sub-property or inverse rules could add sameAs statements that
    # link different alias groups; without such schema entries the groups
    # never change.
    regroup = groups is not None and _derives_aliases(schema)
    delta = g
    for _ in range(max_rounds):
        parts = []
        if "subclass" in rules:
            parts.append(subclass_rule(delta, schema, with_schema=delta is g))
        if "subproperty" in rules:
            parts.append(subproperty_rule(delta, schema, with_schema=delta is g))
        if "inverse" in rules:
            parts.append(inverse_rule(delta, schema))
        if "domain_range" in rules:
            parts.append(domain_range_rule(delta, schema))
        if "transitive" in rules:
            parts.append(transitive_step(delta, g, schema))
        if "defined_class" in rules:
            parts.append(defined_class_rule(g, schema))
        if groups is not None:
            parts.append(same_as_rule(delta, groups))
        derived = parts[0]
        for p in parts[1:]:
            derived = derived.unionByName(p)
        fresh = cut_lineage(minus(derived, g))
        if fresh.isEmpty():
            return g
        g = g.unionByName(fresh)
        delta = fresh
        if _extends_schema(fresh, schema):
            # All statements may have new consequences now.
            schema, delta = read_schema(g, max_rounds), g
            regroup = groups is not None and _derives_aliases(schema)
        if regroup and _joins_groups(fresh, groups):
            groups = alias_groups(g, max_rounds)
    raise RoundLimitError(f"entailment did not converge in {max_rounds} rounds")


def _joins_groups(fresh: DataFrame, groups: DataFrame) -> bool:
    """Whether new sameAs statements link IRIs not already in one group."""
    e = fresh.filter((F.col("p") == SAME_AS) & (F.col("o_kind") == "iri"))
    gs = groups.select(F.col("member").alias("s"), F.col("group").alias("gs"))
    go = groups.select(F.col("member").alias("o"), F.col("group").alias("go"))
    linked = e.join(gs, "s", "left").join(go, "o", "left")
    return not linked.filter(F.col("gs").isNull() | F.col("go").isNull()
                             | (F.col("gs") != F.col("go"))).isEmpty()


# ------------------------------------------------------------------ matching

def is_var(term: str) -> bool:
    return term.startswith("?")


def match_pattern(graph: DataFrame, s: str, p: str, o: str) -> DataFrame:
    """Bindings of one triple pattern; ``?name`` terms are variables.

    A constant object in double quotes is a plain literal, any other an IRI or
    blank node.  A variable in object position binds the object's text.
    """
    return _bindings(graph, s, p, o).select(*dict.fromkeys(t[1:] for t in (s, p, o) if is_var(t)))


def is_object(term: str) -> Column:
    """Whether the object of a row is the constant ``term``."""
    if not term.startswith('"'):
        return (F.col("o") == term) & (F.col("o_kind") != "literal")
    return ((F.col("o") == term[1:-1]) & (F.col("o_kind") == "literal") & F.isnull("lang")
            & F.coalesce(F.col("datatype") == XSD + "string", F.lit(True)))


def _bindings(graph: DataFrame, s: str, p: str, o: str) -> DataFrame:
    """Bindings with a second column for each variable, ``<name> kind``: empty for
    resources, else what tells literals of the same text apart."""
    terms = {"s": s, "p": p, "o": o}
    df = graph
    for col, term in terms.items():
        if not is_var(term):
            df = df.filter(is_object(term) if col == "o" else F.col(col) == F.lit(term))
    if o in (s, p):
        df = df.filter(F.col("o_kind") != "literal")
    first_col: dict[str, str] = {}
    for col, term in terms.items():
        if not is_var(term):
            continue
        if term in first_col:
            df = df.filter(F.col(col) == F.col(first_col[term]))
        else:
            first_col[term] = col
    if not first_col:
        raise ValueError("a pattern needs at least one variable")
    literal = F.when(F.col("o_kind") == "literal", F.concat_ws(
        "", F.lit('"'), "datatype", F.lit("@"), F.lower("lang"))).otherwise("")
    kinds = [(literal if col == "o" else F.lit("")).alias(f"{term[1:]} kind") for term, col in first_col.items()]
    return df.select(*[F.col(col).alias(term[1:]) for term, col in first_col.items()], *kinds)


def match_patterns(graph: DataFrame, patterns: Sequence[tuple[str, str, str]],
                   select: Sequence[str],
                   optional: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Distinct bindings of ``select`` for a conjunction of triple patterns.

    Patterns are joined in the given order on the variables they share; each
    pattern must share a variable with an earlier one (no cartesian
    products), so list the most selective pattern first.  ``optional``
    patterns are left-joined afterwards: a solution without a match keeps
    NULL for the variables they add.
    """
    out = None
    for i, (s, p, o) in enumerate([*patterns, *optional]):
        b = _bindings(graph, s, p, o)
        if out is None:
            out = b
            continue
        shared = [c for c in b.columns if c in out.columns]
        if not shared:
            raise ValueError(f"pattern {(s, p, o)} shares no variable with earlier patterns")
        out = out.join(b, shared, "left" if i >= len(patterns) else "inner")
    return out.select(*select).distinct()


def match_star(graph: DataFrame, required: dict[str, str], optional: dict[str, str] | None = None,
               subject: str = "r") -> DataFrame:
    """Subjects that have all ``required`` properties, in one grouped pass over the graph.

    Each property has a constant object (as in ``match_pattern``) or a ``?name`` that
    binds the object's text.  A subject with several objects gives a row for each
    combination; a variable of an ``optional`` property is NULL where that is missing.
    """
    wanted = {**required, **(optional or {})}
    found = []
    for i, (p, o) in enumerate(wanted.items()):
        here = F.col("p") == p
        found.append((F.collect_set(F.when(here, F.col("o"))) if is_var(o)
                      else F.max(here & is_object(o))).alias(f"_{i}"))
    stars = graph.filter(F.col("p").isin(*wanted)).groupBy(F.col("s").alias(subject)).agg(*found)
    for i, (p, o) in enumerate(wanted.items()):
        if not is_var(o):
            stars = stars.filter(F.col(f"_{i}"))
        else:
            explode = F.explode if p in required else F.explode_outer
            stars = stars.select("*", explode(f"_{i}").alias(o[1:]))
    return stars.select(subject, *[o[1:] for o in wanted.values() if is_var(o)])


# ------------------------------------------------------------------ tables as triples

_XSD_BY_TYPE = {
    "bigint": "long", "int": "int", "smallint": "short", "tinyint": "byte",
    "double": "double", "float": "float", "string": "string", "boolean": "boolean",
    "date": "date", "timestamp": "dateTime", "timestamp_ntz": "dateTime",
}


def _literal_text(c: Column, type_name: str) -> Column:
    if type_name in ("timestamp", "timestamp_ntz"):
        return F.replace(c.cast("string"), F.lit(" "), F.lit("T"))
    return c.cast("string")


def table_to_triples(df: DataFrame, id_col: str, base: str, class_name: str) -> DataFrame:
    """Row triples: subject ``base + 'row_' + id``, one type triple, and one
    typed literal per non-NULL cell, with the datatype from the schema.

    All of a row's triples come from one ``inline`` of an array of structs,
    so the table is read once and no join is needed.
    """
    subject = F.concat(F.lit(base + "row_"), F.col(id_col).cast("string"))
    cells = [F.struct(F.lit(RDF_TYPE).alias("p"), F.lit(base + class_name).alias("o"),
                      F.lit("iri").alias("o_kind"), F.lit(None).cast("string").alias("datatype"))]
    for f in df.schema.fields:
        tname = f.dataType.simpleString()
        xsd = "decimal" if tname.startswith("decimal") else _XSD_BY_TYPE.get(tname, "string")
        cells.append(F.when(F.col(f.name).isNotNull(), F.struct(
            F.lit(base + f.name).alias("p"), _literal_text(F.col(f.name), tname).alias("o"),
            F.lit("literal").alias("o_kind"), F.lit(XSD + xsd).alias("datatype"))))
    return df.select(subject.alias("s"), F.inline(F.array_compact(F.array(*cells))),
                     F.lit(None).cast("string").alias("lang"))


def match_union(graph: DataFrame, alternatives: Sequence[Sequence[tuple[str, str, str]]],
                patterns: Sequence[tuple[str, str, str]], select: Sequence[str]) -> DataFrame:
    """Bag union of alternative pattern groups (each binding the same
    variables), joined to further patterns; distinct bindings of ``select``.

    For example a relation stated in either direction: ``[[(?a, p, ?b)],
    [(?b, p, ?a)]]``.
    """
    branches = []
    for alt in alternatives:
        b = None
        for s, p, o in alt:
            m = _bindings(graph, s, p, o)
            b = m if b is None else b.join(m, [c for c in m.columns if c in b.columns])
        branches.append(b)
    cols = sorted(set(branches[0].columns))
    out = branches[0].select(*cols)
    for b in branches[1:]:
        out = out.unionByName(b.select(*cols))
    for s, p, o in patterns:
        m = _bindings(graph, s, p, o)
        shared = [c for c in m.columns if c in out.columns]
        if not shared:
            raise ValueError(f"pattern {(s, p, o)} shares no variable with earlier patterns")
        out = out.join(m, shared)
    return out.select(*select).distinct()


def graph_merge(*graphs: DataFrame) -> DataFrame:
    """Set union of graphs (data graphs and vocabularies alike)."""
    out = graphs[0].select(*COLUMNS)
    for g in graphs[1:]:
        out = out.unionByName(g.select(*COLUMNS))
    return out.distinct()


def schema_to_ontology(df: DataFrame, base: str, class_name: str, groups: dict[str, str] | None = None,
                       allowed: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Describe a table's columns as vocabulary triples: the row class, one
    datatype property per column with its domain and XSD range, and an
    optional grouping of columns into named parts (``{column: group}``).

    A column with ``allowed`` values (``{column: values}``, as text) has as its range
    a datatype of its own, which lists them in the given order with ``owl:oneOf``.
    """
    cls = base + class_name
    rows = [(cls, RDF_TYPE, OWL + "Class", "iri", None, None)]
    for f in df.schema.fields:
        tname = f.dataType.simpleString()
        xsd = XSD + ("decimal" if tname.startswith("decimal") else _XSD_BY_TYPE.get(tname, "string"))
        prop, values = base + f.name, (allowed or {}).get(f.name)
        rows += [(prop, RDF_TYPE, OWL + "DatatypeProperty", "iri", None, None),
                 (prop, DOMAIN, cls, "iri", None, None),
                 (prop, RANGE, xsd if values is None else f"{prop}_values", "iri", None, None)]
        if values is not None:
            cells = [(f"_:{f.name}_{i}", "bnode") for i in range(len(values))] + [(RDF + "nil", "iri")]
            rows += [(f"{prop}_values", RDF_TYPE, RDFS + "Datatype", "iri", None, None),
                     (f"{prop}_values", OWL + "oneOf", *cells[0], None, None)]
            for value, (cell, _), following in zip(values, cells, cells[1:]):
                rows += [(cell, RDF_FIRST, value, "literal", xsd, None), (cell, RDF_REST, *following, None, None)]
        if groups and f.name in groups:
            rows.append((prop, RDFS + "member", base + groups[f.name], "iri", None, None))
    return df.sparkSession.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))
