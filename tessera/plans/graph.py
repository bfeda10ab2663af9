"""Social-graph queries over a folder of tables, and the jobs that write their outputs.

Each query takes ``(spark, folder)`` and returns a DataFrame; parameters have
the defaults the jobs use. Each ``*_SQL`` constant states the same result in
plain SQL over the raw tables, as an independent cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_mdy
from tessera.operators import graph as G
from tessera.operators import network as N
from tessera.operators import profiles as P
from tessera.session import scratch_path
from tessera.sources.pair_lists import pair_list_line, parse_summary_lines, read_pair_lists, summary_line
from tessera.sources.tables import SCHEMAS, read_table, table_path
from tessera.sources.text_io import key_value_line, read_lines, write_lines

# Year the friend-age reports use unless told otherwise.
AS_OF_YEAR = 2016


def _edges(spark: SparkSession, folder: str, users=None) -> DataFrame:
    return G.to_edges(read_table(spark, folder, "friend_lists"), users)


# ---------------------------------------------------------------- queries


def friend_list_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed friend lists with the number of rejected tokens per line."""
    return G.parse_friend_lists(read_table(spark, folder, "friend_lists")).select("user_id", "friends", "n_rejected")


def friend_edges(spark: SparkSession, folder: str, users=None) -> DataFrame:
    """Directed edges listed in the adjacency lines, optionally for chosen owners."""
    return _edges(spark, folder, users)


def mutual_friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Shared friends of every pair of line owners that has any."""
    return G.mutual_friend_lists(_edges(spark, folder))


def mutual_friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shared friends of every pair that has any."""
    return G.mutual_friend_counts(_edges(spark, folder))


def top_mutual_pairs(spark: SparkSession, folder: str, k: int = 400) -> DataFrame:
    """The k pairs with the most mutual friends."""
    return G.top_mutual_pairs(_edges(spark, folder), k)


def pairs_above_average(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose mutual count is strictly above the mean count."""
    return G.pairs_above_average(_edges(spark, folder))


def _targets(spark: SparkSession, folder: str, targets):
    """The chosen target ids, or by default every line owner."""
    return targets if targets is not None else read_table(spark, folder, "friend_lists").select("user_id")


def friend_recommendations(spark: SparkSession, folder: str, targets=None, k: int = 10) -> DataFrame:
    """Up to k people each target may know, excluding ids the target lists."""
    return G.recommend_friends(_edges(spark, folder), _targets(spark, folder, targets), k, exclude="out")


def friend_recommendations_incoming(spark: SparkSession, folder: str, targets=None, k: int = 10) -> DataFrame:
    """Ranked suggestions excluding candidates who list the target."""
    return G.recommend_friends(_edges(spark, folder), _targets(spark, folder, targets), k, exclude="in")


def friend_recommendation_lines(spark: SparkSession, folder: str, targets=None, k: int = 10) -> DataFrame:
    """Each target's suggested ids in rank order, ``[]`` for a target with friends but none."""
    edges = _edges(spark, folder)
    chosen = _targets(spark, folder, targets)
    return G.recommendation_lists(edges, G.recommend_friends(edges, chosen, k, exclude="out"), chosen)


def friend_candidates(spark: SparkSession, folder: str, targets=None) -> DataFrame:
    """Every suggestion with its score, unranked and unlimited."""
    return G.friend_candidates(_edges(spark, folder), _targets(spark, folder, targets), exclude="out")


def reciprocal_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Edges confirmed by both sides."""
    return G.reciprocal_edges(_edges(spark, folder))


def two_hop_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every path src -> via -> dst along listed edges."""
    return G.two_hop_paths(_edges(spark, folder))


def common_friends(spark: SparkSession, folder: str, a: int = 10, b: int = 12) -> DataFrame:
    """Friends two users have in common."""
    return G.common_friends(_edges(spark, folder, [a, b]), a, b)


def common_friend_profiles(spark: SparkSession, folder: str, a: int = 10, b: int = 12) -> DataFrame:
    """Names and states of two users' common friends, as 'first last:state'."""
    common = G.common_friends(_edges(spark, folder, [a, b]), a, b)
    return P.common_friend_profiles(common, read_table(spark, folder, "members"))


def member_profile_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with a typed birth date and a flag for dates that do not parse."""
    return P.parse_profiles(read_table(spark, folder, "members"))


def member_ages(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Each member's age in ``as_of_year``."""
    return P.member_ages(read_table(spark, folder, "members"), as_of_year)


def avg_friend_age(
    spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR, keep_friendless: bool = True
) -> DataFrame:
    """Mean age of each line owner's friends whose age is known."""
    lists = read_table(spark, folder, "friend_lists")
    return P.avg_friend_age(lists, G.to_edges(lists), read_table(spark, folder, "members"), as_of_year, keep_friendless)


def friend_age_ranking(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR, k: int = 400) -> DataFrame:
    """The k users whose friends are oldest on average."""
    return P.top_by_avg_age(avg_friend_age(spark, folder, as_of_year, True), k)


def friend_age_top_addresses(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR, k: int = 20) -> DataFrame:
    """Addresses of the k users whose friends are oldest, ranked before the lookup."""
    top = P.top_by_avg_age(avg_friend_age(spark, folder, as_of_year, False), k)
    return P.with_addresses(top, read_table(spark, folder, "members"))


def mutual_friend_states(spark: SparkSession, folder: str) -> DataFrame:
    """First names and number of distinct states of each pair's mutual friends."""
    members = read_table(spark, folder, "members").select("user_id", "first_name", "state", F.lit(True).alias("known"))
    triples = G.mutual_friend_triples(_edges(spark, folder), members).fillna({"known": False})
    return P.summarize_mutual_friends(triples)


def profile_field_index(spark: SparkSession, folder: str) -> DataFrame:
    """Members holding each lowercased whole profile field value."""
    return P.field_value_index(read_table(spark, folder, "members"))


def member_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How influential each person is: high when listed by people who are influential themselves."""
    lists = read_table(spark, folder, "friend_lists")
    return N.influence(lists, G.to_edges(lists))


def friend_communities(spark: SparkSession, folder: str, rounds: int = 10) -> DataFrame:
    """Communities of people who are mostly friends with each other."""
    lists = read_table(spark, folder, "friend_lists")
    return N.communities(lists, G.to_edges(lists), rounds)


def friend_recommendation_quality(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Precision and recall of the suggestions when a fifth of the listed friendships is hidden from them."""
    return G.suggestion_quality(_edges(spark, folder), k)


def social_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load profiles and friend lists into typed tables; returns every value set aside, with its reason."""
    return load_social_tables(spark, table_path(folder, "members"), table_path(folder, "friend_lists"),
                              scratch_path(spark, "social-tables"))


# ---------------------------------------------------------------- jobs


def load_social_tables(spark: SparkSession, members_path: str, friend_lists_path: str, output_path: str) -> DataFrame:
    """Job: write ``profiles``, ``friend_lists`` and ``set_aside`` tables under ``output_path``.

    Set aside are birth dates that do not parse and friend-list pieces that are
    not ids, as ``(user_id, reason, value)``. The profile or line itself stays in
    its table without them. Returns the set-aside table read back.
    """
    members = spark.read.schema(SCHEMAS["members"]).parquet(members_path)
    lists = G.parse_friend_lists(spark.read.schema(SCHEMAS["friend_lists"]).parquet(friend_lists_path))
    P.parse_profiles(members).write.mode("overwrite").parquet(f"{output_path}/profiles")
    lists.select("user_id", "friends", "n_rejected").write.mode("overwrite").parquet(f"{output_path}/friend_lists")
    dates = members.where(parse_mdy(F.col("dob")).isNull()).select("user_id", F.lit("bad_birth_date").alias("reason"), F.col("dob").alias("value"))
    ids = lists.select("user_id", F.lit("bad_friend_id").alias("reason"), F.explode("rejected").alias("value"))
    dates.union(ids).write.mode("overwrite").parquet(f"{output_path}/set_aside")
    return spark.read.parquet(f"{output_path}/set_aside")


def write_friend_lists(spark: SparkSession, friend_lists_path: str, output_path: str) -> DataFrame:
    """Job: write the typed friend lists as a table, and lines with rejected tokens under ``<output>_rejected``.

    Returns the table read back.
    """
    raw = spark.read.schema("user_id bigint, friends string").parquet(friend_lists_path)
    parsed = G.parse_friend_lists(raw)
    parsed.where(F.col("n_rejected") > 0).select("user_id", "rejected").write.mode("overwrite").parquet(output_path + "_rejected")
    parsed.select("user_id", "friends", "n_rejected").write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def write_profiles(spark: SparkSession, members_path: str, output_path: str) -> DataFrame:
    """Job: write typed profiles, and the members whose birth date does not parse under ``<output>_bad_birth_dates``.

    Every member is in the profile table, where a bad date is null and so stays
    out of age results; the quarantine keeps the date as it was written.
    Returns the table read back.
    """
    members = spark.read.schema(SCHEMAS["members"]).parquet(members_path)
    bad = members.where(parse_mdy(F.col("dob")).isNull())
    bad.select("user_id", "dob").write.mode("overwrite").parquet(output_path + "_bad_birth_dates")
    P.parse_profiles(members).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def write_mutual_friend_lists(spark: SparkSession, friend_lists_path: str, output_path: str) -> DataFrame:
    """Job: parse friend lines, write one ``a,b<TAB>id id `` line per pair.

    Lines with rejected tokens are written beside the output under
    ``<output>_rejected``. Returns the pairs it wrote.
    """
    raw = spark.read.schema("user_id bigint, friends string").parquet(friend_lists_path)
    parsed = G.parse_friend_lists(raw)
    write_lines(parsed.where(F.col("n_rejected") > 0), output_path + "_rejected",
                key_value_line(F.col("user_id"), F.array_join("rejected", ",")))
    pairs = G.mutual_friend_lists(G.to_edges(raw))
    write_lines(pairs, output_path, pair_list_line(F.col("user_a"), F.col("user_b"), F.col("mutual")))
    return pairs


def write_mutual_friend_states(spark: SparkSession, pair_list_path: str, members_path: str, output_path: str) -> DataFrame:
    """Job: read pair lists written by :func:`write_mutual_friend_lists`, write 'a,b<TAB>[names]:n'."""
    pairs, _ = read_pair_lists(spark, pair_list_path)
    members = spark.read.parquet(members_path).select("user_id", "first_name", "state", F.lit(True).alias("known"))
    triples = (
        pairs.select("user_a", "user_b", F.explode("mutual").alias("friend_id"))
        .join(members.withColumnRenamed("user_id", "friend_id"), "friend_id", "left")
        .fillna({"known": False})
    )
    out = P.summarize_mutual_friends(triples)
    write_lines(out, output_path, summary_line(F.col("user_a"), F.col("user_b"), F.col("names"), F.col("n_states")))
    return out


def load_mutual_friend_states(spark: SparkSession, summary_path: str, rejected_path: str) -> DataFrame:
    """Job: read the text of :func:`write_mutual_friend_states` back; lines that do not match go to ``rejected_path``."""
    rows, rejected = parse_summary_lines(read_lines(spark, summary_path))
    write_lines(rejected, rejected_path, F.col("value"))
    return rows


def write_friend_recommendations(
    spark: SparkSession, friend_lists_path: str, output_path: str, targets=None, k: int = 10
) -> DataFrame:
    """Job: one ``id<TAB>c1,c2,...`` line per target, candidates in rank order.

    A target with friends but no candidate is written with an empty list.
    """
    lists = spark.read.schema("user_id bigint, friends string").parquet(friend_lists_path)
    chosen = targets if targets is not None else lists.select("user_id")
    edges = G.to_edges(lists)
    lines = G.recommendation_lists(edges, G.recommend_friends(edges, chosen, k), chosen)
    write_lines(lines, output_path, key_value_line(F.col("user_id"), F.array_join("candidates", ",")))
    return lines


def write_friend_age_ranking(
    spark: SparkSession, friend_lists_path: str, members_path: str, output_path: str, as_of_year: int, k: int = 400
) -> DataFrame:
    """Job: one ``user<TAB>avg_age`` line per ranked user, in rank order."""
    lists = spark.read.schema("user_id bigint, friends string").parquet(friend_lists_path)
    members = spark.read.parquet(members_path)
    ranked = P.top_by_avg_age(P.avg_friend_age(lists, G.to_edges(lists), members, as_of_year), k)
    ranked.orderBy("rank").coalesce(1).select(key_value_line(F.col("user_id"), F.col("avg_age")).alias("value")) \
        .write.mode("overwrite").text(output_path)
    return ranked


def write_top_mutual_pairs(spark: SparkSession, friend_lists_path: str, output_path: str, k: int = 400) -> DataFrame:
    """Job: one ``a,b<TAB>count`` line per pair, in rank order."""
    edges = G.to_edges(spark.read.schema("user_id bigint, friends string").parquet(friend_lists_path))
    top = G.top_mutual_pairs(edges, k)
    line = key_value_line(F.concat_ws(",", F.col("user_a").cast("string"), F.col("user_b").cast("string")), F.col("n_mutual"))
    top.orderBy("rank").coalesce(1).select(line.alias("value")).write.mode("overwrite").text(output_path)
    return top


# ---------------------------------------------------------------- SQL cross-checks

# Friend edges in SQL: split on commas, trim white space, keep all-digit ids,
# drop self-references and repeats.
EDGES_SQL = r"""
WITH toks AS (
  SELECT user_id, regexp_replace(unnest(string_split(coalesce(friends, ''), ',')), '^\s+|\s+$', '', 'g') AS t
  FROM friend_lists
)
SELECT DISTINCT user_id, TRY_CAST(t AS BIGINT) AS friend_id FROM toks
WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL AND TRY_CAST(t AS BIGINT) <> user_id
"""

FRIEND_EDGES_SQL = EDGES_SQL

FRIEND_LIST_PARSE_SQL = r"""
WITH toks AS (
  SELECT user_id, list_transform(string_split(coalesce(friends, ''), ','),
                                 lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS ts
  FROM friend_lists
)
SELECT user_id,
       list_transform(list_filter(ts, lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL),
                      lambda x: CAST(x AS BIGINT)) AS friends,
       CAST(len(list_filter(ts, lambda x: x <> '' AND NOT (regexp_full_match(x, '[0-9]+')
                                      AND TRY_CAST(x AS BIGINT) IS NOT NULL))) AS INTEGER) AS n_rejected
FROM toks
"""

MUTUAL_FRIEND_LISTS_SQL = f"""
WITH edges AS ({EDGES_SQL})
SELECT a.user_id AS user_a, b.user_id AS user_b, list_sort(list(a.friend_id)) AS mutual
FROM edges a JOIN edges b ON a.friend_id = b.friend_id AND a.user_id < b.user_id
GROUP BY 1, 2
"""

MUTUAL_FRIEND_COUNTS_SQL = f"""
WITH edges AS ({EDGES_SQL})
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_mutual
FROM edges a JOIN edges b ON a.friend_id = b.friend_id AND a.user_id < b.user_id
GROUP BY 1, 2
"""

TOP_MUTUAL_PAIRS_SQL = f"""
WITH c AS ({MUTUAL_FRIEND_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY n_mutual DESC, user_a, user_b) AS INTEGER) AS rank, user_a, user_b, n_mutual
FROM c ORDER BY n_mutual DESC, user_a, user_b LIMIT 400
"""

PAIRS_ABOVE_AVERAGE_SQL = f"""
WITH l AS ({MUTUAL_FRIEND_LISTS_SQL})
SELECT user_a, user_b, mutual, CAST(len(mutual) AS BIGINT) AS n_mutual FROM l
WHERE len(mutual) > (SELECT avg(len(mutual)) FROM l)
"""

_CANDIDATES_SQL = """
WITH edges AS ({edges}),
scores AS (
  SELECT m.friend_id AS user_id, t.friend_id AS candidate_id, count(*) AS score
  FROM edges m JOIN edges t ON m.user_id = t.user_id AND m.friend_id <> t.friend_id
  WHERE m.friend_id IN (SELECT user_id FROM friend_lists)
  GROUP BY 1, 2
)
SELECT s.* FROM scores s
WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE {excl})
"""

FRIEND_CANDIDATES_SQL = _CANDIDATES_SQL.format(
    edges=EDGES_SQL, excl="e.user_id = s.user_id AND e.friend_id = s.candidate_id")


def _ranked_sql(cands: str, k: int) -> str:
    return f"""
WITH c AS ({cands}),
r AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id) AS INTEGER) AS rank,
             candidate_id, score FROM c)
SELECT user_id, rank, candidate_id, score FROM r WHERE rank <= {k}
"""


FRIEND_RECOMMENDATIONS_SQL = _ranked_sql(FRIEND_CANDIDATES_SQL, 10)
FRIEND_RECOMMENDATIONS_INCOMING_SQL = _ranked_sql(
    _CANDIDATES_SQL.format(edges=EDGES_SQL, excl="e.user_id = s.candidate_id AND e.friend_id = s.user_id"), 10)

_KNOWN_EDGES_SQL = f"SELECT * FROM ({EDGES_SQL}) WHERE (user_id + friend_id) % 5 <> 0"

FRIEND_RECOMMENDATION_QUALITY_SQL = f"""
WITH hidden AS (SELECT * FROM ({EDGES_SQL}) WHERE (user_id + friend_id) % 5 = 0),
suggested AS (
  SELECT s.rank, h.user_id IS NOT NULL AS hit
  FROM ({_ranked_sql(_CANDIDATES_SQL.format(edges=_KNOWN_EDGES_SQL, excl="e.user_id = s.user_id AND e.friend_id = s.candidate_id"), 10)}) s
  LEFT JOIN hidden h ON h.user_id = s.user_id AND h.friend_id = s.candidate_id
  WHERE s.user_id IN (SELECT user_id FROM hidden)
)
SELECT CAST(k AS INTEGER) AS k, count(rank) AS n_suggested, count(*) FILTER (hit) AS n_hits,
       n_hits / nullif(n_suggested, 0) AS precision, n_hits / nullif((SELECT count(*) FROM hidden), 0) AS recall
FROM range(1, 11) r(k) LEFT JOIN suggested ON rank <= k GROUP BY k
"""

FRIEND_RECOMMENDATION_LINES_SQL = f"""
WITH edges AS ({EDGES_SQL}), recs AS ({FRIEND_RECOMMENDATIONS_SQL}),
keys AS (SELECT user_id FROM edges UNION SELECT user_id FROM recs)
SELECT k.user_id,
       coalesce((SELECT list(r.candidate_id ORDER BY r.rank) FROM recs r WHERE r.user_id = k.user_id),
                CAST([] AS BIGINT[])) AS candidates
FROM keys k
"""

RECIPROCAL_FRIENDSHIPS_SQL = f"""
WITH edges AS ({EDGES_SQL})
SELECT e.user_id, e.friend_id FROM edges e
WHERE EXISTS (SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)
"""

TWO_HOP_PATHS_SQL = f"""
WITH edges AS ({EDGES_SQL})
SELECT a.user_id AS src, a.friend_id AS via, b.friend_id AS dst
FROM edges a JOIN edges b ON a.friend_id = b.user_id
"""

COMMON_FRIENDS_SQL = f"""
WITH edges AS ({EDGES_SQL})
SELECT friend_id FROM edges WHERE user_id = 10
INTERSECT
SELECT friend_id FROM edges WHERE user_id = 12
"""

COMMON_FRIEND_PROFILES_SQL = f"""
WITH c AS ({COMMON_FRIENDS_SQL})
SELECT c.friend_id, m.first_name, m.last_name, m.state,
       coalesce(m.first_name, '') || ' ' || coalesce(m.last_name, '') || ':' || coalesce(m.state, '') AS label
FROM c JOIN members m ON m.user_id = c.friend_id
"""

# A real month/day/year date: 1-2 digit month and day, 4-digit year.
_BIRTH_SQL = r"""CASE WHEN regexp_full_match(regexp_replace(dob, '^\s+|\s+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  THEN TRY_CAST(try_strptime(regexp_replace(dob, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) END"""

MEMBER_PROFILE_PARSE_SQL = f"""
SELECT user_id, first_name, last_name, address, city, state, zip_code, country, username,
       {_BIRTH_SQL} AS birth_date, ({_BIRTH_SQL}) IS NOT NULL AS dob_ok
FROM members
"""

SOCIAL_TABLES_LOAD_SQL = rf"""
SELECT user_id, 'bad_birth_date' AS reason, dob AS value FROM members WHERE ({_BIRTH_SQL}) IS NULL
UNION ALL
SELECT user_id, 'bad_friend_id', t FROM (
  SELECT user_id, regexp_replace(unnest(string_split(coalesce(friends, ''), ',')), '^\s+|\s+$', '', 'g') AS t FROM friend_lists)
WHERE t <> '' AND NOT (regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL)
"""

MEMBER_AGES_SQL = f"SELECT user_id, CAST({AS_OF_YEAR} - year({_BIRTH_SQL}) AS INTEGER) AS age FROM members"

_AVG_AGE_SQL = f"""
WITH edges AS ({EDGES_SQL}),
ages AS ({MEMBER_AGES_SQL}),
known AS (SELECT e.user_id, avg(a.age) AS avg_age FROM edges e JOIN ages a ON a.user_id = e.friend_id
          WHERE a.age IS NOT NULL GROUP BY 1)
"""

AVG_FRIEND_AGE_SQL = _AVG_AGE_SQL + """
SELECT f.user_id, coalesce(k.avg_age, 0.0) AS avg_age FROM friend_lists f LEFT JOIN known k ON k.user_id = f.user_id
"""

FRIEND_AGE_RANKING_SQL = f"""
WITH a AS ({AVG_FRIEND_AGE_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_age DESC, user_id) AS INTEGER) AS rank, user_id, avg_age
FROM a ORDER BY avg_age DESC, user_id LIMIT 400
"""

FRIEND_AGE_TOP_ADDRESSES_SQL = _AVG_AGE_SQL + """,
top AS (SELECT CAST(row_number() OVER (ORDER BY avg_age DESC, user_id) AS INTEGER) AS rank, user_id, avg_age
        FROM known ORDER BY avg_age DESC, user_id LIMIT 20)
SELECT t.rank, t.user_id, m.address, m.city, m.state, t.avg_age FROM top t JOIN members m ON m.user_id = t.user_id
"""

MUTUAL_FRIEND_STATES_SQL = f"""
WITH edges AS ({EDGES_SQL}),
tri AS (SELECT a.user_id AS user_a, b.user_id AS user_b, a.friend_id
        FROM edges a JOIN edges b ON a.friend_id = b.friend_id AND a.user_id < b.user_id)
SELECT user_a, user_b,
       coalesce(list(m.first_name ORDER BY tri.friend_id) FILTER (WHERE m.first_name IS NOT NULL), []) AS names,
       count(DISTINCT m.state) AS n_states
FROM tri LEFT JOIN members m ON m.user_id = tri.friend_id
GROUP BY 1, 2
"""

PROFILE_FIELD_INDEX_SQL = """
WITH v AS (
  SELECT user_id, lower(unnest([first_name, last_name, address, city, state, zip_code, country, username, dob])) AS value
  FROM members
)
SELECT value, list_sort(list(user_id)) AS ids FROM v WHERE value IS NOT NULL GROUP BY value
"""
