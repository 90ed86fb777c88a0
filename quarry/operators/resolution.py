"""Entity resolution: match records of one real party, then merge them by survivorship.

Matching never compares all pairs.  Each record gets blocking keys that
survive spelling differences — a name fingerprint (case, punctuation, legal
suffixes and word order removed), a sound-alike form of it, the e-mail, the
tax id and the last ten phone digits.  Two records of a tenant link when they
share a key and their names are alike too: a shared phone or mailbox alone does
not make one party.  Under each key, records of one name link to the first of
them (smallest id), and only distinct names that also have a like word are
compared.  Clusters are the connected components of the links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import NULL_LIKE_STAGING, is_null_like, ustrip
from quarry.operators.graph import ensure_checkpoint_dir, connected_components

# Legal-form and filler words ignored when comparing organisation names.
LEGAL_WORDS = ("pvt", "private", "ltd", "limited", "llp", "llc", "inc", "co", "corp", "corporation",
               "company", "plc", "gmbh", "sa", "the", "and")
MIN_KEY_LENGTH = 4
STRONGEST_KEYS = ("TAX_ID", "EMAIL", "PHONE")


def name_tokens(name: Column) -> Column:
    cleaned = F.lower(F.regexp_replace(ustrip(name), r"(?U)[^\p{L}\p{Nd}\s]", " "))
    words = F.filter(F.split(cleaned, r"(?U)\s+"), lambda w: (w != "") & ~w.isin(*LEGAL_WORDS))
    return F.array_sort(F.array_distinct(words))


def name_fingerprint(name: Column) -> Column:
    return F.array_join(name_tokens(name), " ")


def name_soundalike(name: Column) -> Column:
    return F.array_join(F.array_sort(F.transform(name_tokens(name), lambda w: F.soundex(w))), " ")


def words_alike(a: Column, b: Column) -> Column:
    """Equal words, or longer ones without digits that differ by one edit, or by two if they also sound alike."""
    edits, shorter = F.levenshtein(a, b), F.least(F.length(a), F.length(b))
    spelled = ~F.concat(a, b).rlike(r"\d") & (((shorter >= 4) & (edits <= 1)) | ((shorter >= 6) & (edits <= 2) & (F.soundex(a) == F.soundex(b))))
    return (a == b) | spelled


def names_alike(a: Column, b: Column) -> Column:
    """Whether each word of the shorter name fingerprint has a like one in the other; one clearly different word decides
    against it.  A single word is alike only to a single word."""
    x, y = F.split(a, " "), F.split(b, " ")
    within = lambda few, many: F.forall(few, lambda w: F.exists(many, lambda v: words_alike(w, v)))
    enough = (F.size(x) == F.size(y)) | (F.least(F.size(x), F.size(y)) >= 2)
    return enough & F.when(F.size(x) <= F.size(y), within(x, y)).otherwise(within(y, x))


def word_keys(name_key: Column) -> Column:
    """Keys of which like names share one: each word, the word without each of its letters, and its sound."""
    def keys(word: Column) -> Column:
        shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))
        spelled = (F.length(word) >= 4) & ~word.rlike(r"\d")
        return F.concat(F.array(word), F.when(spelled, F.concat(shorter, F.array(F.soundex(word)))).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.flatten(F.transform(F.split(name_key, " "), keys)))


def _real(c: Column) -> Column:
    return F.when(~is_null_like(c, NULL_LIKE_STAGING) & (F.length(c) >= MIN_KEY_LENGTH), c)


def blocking_keys(records: DataFrame, name: str, email: str, phone: str, tax_id: str) -> DataFrame:
    """(tenant_id, entity_id, name_key, key_kind, key) rows of usable blocking keys; name_key is empty without a name."""
    digits = F.regexp_replace(F.col(phone), r"(?U)\D", "")
    keys = F.array(
        F.struct(F.lit("NAME").alias("kind"), _real(name_fingerprint(F.col(name))).alias("key")),
        F.struct(F.lit("NAME_SOUND").alias("kind"), _real(name_soundalike(F.col(name))).alias("key")),
        F.struct(F.lit("EMAIL").alias("kind"), _real(F.lower(ustrip(F.col(email)))).alias("key")),
        F.struct(F.lit("TAX_ID").alias("kind"), _real(F.upper(ustrip(F.col(tax_id)))).alias("key")),
        F.struct(F.lit("PHONE").alias("kind"),
                 F.when(F.length(digits) >= 7, F.substring(digits, -10, 10)).alias("key")),
    )
    return (records.select("tenant_id", "entity_id", F.coalesce(name_fingerprint(F.col(name)), F.lit("")).alias("name_key"),
                           F.explode(keys).alias("k"))
                   .select("tenant_id", "entity_id", "name_key", F.col("k.kind").alias("key_kind"), F.col("k.key").alias("key"))
                   .filter(F.col("key").isNotNull()))


def of_several_names(named: DataFrame, group: list[str]) -> DataFrame:
    """The rows whose key belongs to more than one name; only there is anything to compare."""
    several = named.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*group)
    return named.join(several, group, "left_semi")


def key_links(keys: DataFrame) -> DataFrame:
    """(src, dst, key_kind) links between records that share a key and have alike names.

    A record without a name says nothing against the others, so the shared key decides: it joins the first named one, or else the
    first.  It does so under its strongest key alone, or a phone of one party and the mailbox of another would merge both."""
    group = ["tenant_id", "key_kind", "key"]
    names = keys.groupBy(*group, "name_key").agg(F.min("entity_id").alias("dst")).checkpoint()
    same = (keys.filter(F.col("name_key") != "").join(names, [*group, "name_key"]).filter(F.col("entity_id") != F.col("dst"))
                .withColumnRenamed("entity_id", "src"))
    named = names.filter(F.col("name_key") != "")
    worded = of_several_names(named, group).withColumn("word_key", F.explode(word_keys(F.col("name_key"))))
    others = worded.withColumnsRenamed({"name_key": "other_name", "dst": "src"})
    alike = worded.join(others, [*group, "word_key"]).filter((F.col("name_key") < F.col("other_name")) &
                                                             names_alike(F.col("name_key"), F.col("other_name"))).distinct()
    strength = F.array_position(F.array(*(F.lit(k) for k in STRONGEST_KEYS)), F.col("key_kind"))
    firsts = names.groupBy(*group).agg(F.min_by("dst", F.struct(F.col("name_key") == "", "dst")).alias("dst"))
    joined = (keys.filter(F.col("name_key") == "").join(firsts, group).filter(F.col("entity_id") != F.col("dst"))
                  .groupBy(F.col("entity_id").alias("src")).agg(F.min(F.struct(strength.alias("strength"), "key", "dst", "key_kind")).alias("link"))
                  .select("src", "link.dst", "link.key_kind"))
    columns = ["src", "dst", "key_kind"]
    return same.select(*columns).unionByName(alike.select(*columns)).unionByName(joined.select(*columns))


def match_clusters(records: DataFrame, name: str = "customer_name", email: str = "primary_email",
                   phone: str = "primary_phone", tax_id: str = "gst_number") -> DataFrame:
    """entity_id, cluster_id, cluster_size, match_keys for records sharing a
    cluster with at least one other record of their tenant."""
    ensure_checkpoint_dir(records)
    keys = blocking_keys(records, name, email, phone, tax_id).checkpoint()
    links = key_links(keys).checkpoint()
    edges = links.select("src", "dst").distinct()
    comps = connected_components(edges).withColumnRenamed("node_id", "entity_id").withColumnRenamed(
        "label", "cluster_id")
    sizes = comps.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    via = (links.select(F.explode(F.array("src", "dst")).alias("entity_id"), "key_kind").groupBy("entity_id")
                .agg(F.array_sort(F.collect_set("key_kind")).alias("match_keys")))
    return (comps.join(sizes, "cluster_id").join(via, "entity_id", "left")
                 .select("entity_id", "cluster_id", "cluster_size",
                         F.coalesce("match_keys", F.array().cast("array<string>")).alias("match_keys")))


def golden_records(values: DataFrame, clusters: DataFrame) -> DataFrame:
    """One golden record per cluster: for every attribute, the value of the most
    recently loaded record that carries a real value (ties: larger entity id);
    ``values`` holds (entity_id, attribute_name, attribute_value, loaded_at)."""
    v = (values.join(clusters.select("entity_id", "cluster_id"), "entity_id", "inner")
               .filter(~is_null_like(F.col("attribute_value"), NULL_LIKE_STAGING)))
    best = (v.groupBy("cluster_id", "attribute_name")
             .agg(F.max_by(F.struct("attribute_value", "entity_id"), F.struct("loaded_at", "entity_id")).alias("b")))
    members = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("source_records"))
    return (best.groupBy("cluster_id")
                .agg(F.map_from_entries(F.collect_list(F.struct("attribute_name", "b.attribute_value")))
                      .alias("golden_payload"),
                     F.map_from_entries(F.collect_list(F.struct("attribute_name", "b.entity_id")))
                      .alias("survivor_of"))
                .join(members, "cluster_id", "inner"))
