"""Reference lists: the currency code list (SDMX structure XML) and the
series catalogue (CSV lines)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxledger.functions.exprs import CATALOG_CSV_COLUMNS, CATALOG_WIDTHS, is_currency_code

CURRENCY_CODELIST = "CL_CURRENCY"


def codelist_schema(message: str = "mes", structure: str = "str", common: str = "com") -> T.StructType:
    """Schema of an SDMX 2.1 structure message down to code names.  Spark's
    XML reader names fields by their literal prefix, so the prefixes are
    parameters; arrays make a single code or name parse the same way."""
    name = T.StructType([T.StructField("_VALUE", T.StringType()),
                         T.StructField("_xml:lang", T.StringType())])
    code = T.StructType([T.StructField("_id", T.StringType()),
                         T.StructField(f"{common}:Name", T.ArrayType(name))])
    codelist = T.StructType([T.StructField("_id", T.StringType()),
                             T.StructField(f"{structure}:Code", T.ArrayType(code))])
    lists = T.StructType([T.StructField(f"{structure}:Codelist", T.ArrayType(codelist))])
    structures = T.StructType([T.StructField(f"{structure}:Codelists", lists)])
    return T.StructType([T.StructField(f"{message}:Structures", structures)])


def shred_codelists(docs: DataFrame, codelist: str = CURRENCY_CODELIST, message: str = "mes",
                    structure: str = "str", common: str = "com") -> DataFrame:
    """(doc_id, fetched_at, pos, code_id, name) for every code of the named
    code list, `name` being the code's first name in document order,
    whatever its language, entities decoded."""
    parsed = docs.select("doc_id", "fetched_at",
                         F.from_xml("body", codelist_schema(message, structure, common)).alias("x"))
    lists = parsed.select("doc_id", "fetched_at", F.explode(
        F.col(f"x.`{message}:Structures`.`{structure}:Codelists`.`{structure}:Codelist`")).alias("cl"))
    codes = (lists.where(F.col("cl._id") == F.lit(codelist))
             .select("doc_id", "fetched_at", F.posexplode(F.col(f"cl.`{structure}:Code`")).alias("pos", "code")))
    return codes.select("doc_id", "fetched_at", "pos", F.col("code._id").alias("code_id"),
                        F.get(F.col(f"code.`{common}:Name`"), 0)["_VALUE"].alias("name"))


def load_currency_codes(docs: DataFrame, codelist: str = CURRENCY_CODELIST) -> DataFrame:
    """Currency code table from code-list documents.  The code is the
    first three characters of the id with trailing spaces removed and kept
    only if three characters remain ('_T' is dropped; a longer id survives
    as its prefix).  A repeated code takes the latest-fetched document, then
    the later doc_id, then the first occurrence."""
    codes = shred_codelists(docs, codelist)
    code = F.rtrim(F.substring(F.col("code_id"), 1, 3))
    codes = codes.withColumn("currency_code", code).where(F.length("currency_code") == 3)
    best = codes.groupBy("currency_code").agg(
        F.max_by("name", F.struct("fetched_at", "doc_id", (-F.col("pos")).alias("p"))).alias("currency_name"))
    return best.select("currency_code", "currency_name")


@dataclass
class CatalogLoad:
    """accepted: one row per accepted distinct line with dup_currency;
    rejected: (line_id, rule) of each rejected line; ok: whether the load
    may be published (no rejected line, no repeated currency)."""
    accepted: DataFrame
    rejected: DataFrame

    def ok(self) -> bool:
        return self.rejected.isEmpty() and self.accepted.where(F.col("dup_currency")).isEmpty()


def load_series_catalog(catalog_lines: DataFrame) -> CatalogLoad:
    """Catalogue candidates (currency, key, titles as landed) with the
    width and currency-format rules; lines equal in all text columns count
    once, and accepted lines that differ but share a currency are flagged."""
    rules = [(f"width_{c.lower()}", F.coalesce(F.length(c) > F.lit(w), F.lit(False)))
             for c, w in CATALOG_WIDTHS.items() if c != "CURRENCY"]
    rules.append(("currency_format", ~is_currency_code("CURRENCY")))
    flags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull())
    lines = catalog_lines.withColumn("_rules", flags)
    rejected = lines.where(F.size("_rules") > 0).select("line_id", F.explode("_rules").alias("rule"))
    accepted = lines.where(F.size("_rules") == 0).dropDuplicates(list(CATALOG_CSV_COLUMNS))
    per_currency = Window.partitionBy("CURRENCY")
    accepted = accepted.select(
        F.col("CURRENCY").alias("currency"), F.col("KEY").alias("series_key"),
        F.col("TITLE").alias("title"), F.col("TITLE_COMPL").alias("title_compl"),
        (F.count(F.lit(1)).over(per_currency) > 1).alias("dup_currency"))
    return CatalogLoad(accepted, rejected)
