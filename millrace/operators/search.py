"""A persisted inverted index with batch BM25 search (Robertson and Zaragoza, 2009)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import tokens
from millrace.operators.joins import lookup_join, salted_join
from millrace.operators.ranking import latest_per_key, top_per_group
from millrace.operators.reshape import compute_once, explode_structs, union_by_name
from millrace.sources.stored import StoredTable
from millrace.sources.workspace import materialize

# BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1, B = 1.2, 0.75

# Query batches with up to this many terms in total are scored exhaustively, with the term filter pushed down to the
# Parquet scan.
FEW_TERMS = 200

# Documents and queries with up to this many matchable terms are joined on term combinations. Longer ones would
# generate too many combinations, so they are joined on individual terms. Both strategies are exact.
SHORT_DOCUMENT, SHORT_QUERY = 8, 50

Step = Callable[[DataFrame], DataFrame]


class SearchIndex:
    """An inverted index stored at ``path``.

    Input documents have the ``keys`` columns, a ``text`` column and any other columns, which become attributes. Each
    is stored as a document row with its length and attributes, plus one posting per term. Both row types share one
    table, so the text is read once and writes update them atomically.

    With a ``version`` column, updates are append-only: reads use only the latest version of each document.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: str | None = None,
    ):
        self.keys = list(keys)
        self.version = version
        self.table = StoredTable(spark, path)

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return self.table.exists()

    def rebuild(self, documents: DataFrame) -> None:
        """Overwrite the index with the given documents."""
        self.table.replace(self.entries_of(documents))

    def documents(self) -> DataFrame:
        """Return one row per document, with ``doc_length`` and its attributes."""
        documents = (
            self.table.read().filter(F.isnull("term")).drop("term", "term_count")
        )
        return (
            latest_per_key(documents, self.keys, self.version)
            if self.version
            else documents
        )

    def postings(self) -> DataFrame:
        """Return one row per document and distinct term."""
        postings = self.table.read().filter(F.isnotnull("term"))
        if self.version:
            postings = postings.join(
                self.documents(), [*self.keys, self.version], "left_semi"
            )
        return postings.select(*self.keys, "term", "term_count", "doc_length")

    def term_statistics(self) -> DataFrame:
        """Return each term's document frequency, occurrence counts, mean document length and IDF."""
        return (
            self.postings()
            .groupBy("term")
            .agg(
                F.count("*").alias("doc_count"),
                F.sum("term_count").alias("total_count"),
                F.max("term_count").alias("max_count"),
                F.avg("doc_length").alias("mean_doc_length"),
            )
            .withColumn("idf", self._idf())
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        where: Column | str | None = None,
        per: Sequence[str] = (),
    ) -> DataFrame:
        """Return the top ``k`` documents for each ``query_text``, with ``score``, ``result_rank`` and attributes.

        ``where`` filters candidates by their attributes without affecting scores. With ``per``, the top ``k`` are
        returned for each value of those attributes. Ties are broken by ascending key.
        """
        documents = (
            self.documents() if where is None else self.documents().filter(where)
        )

        def select_top_k(scores: DataFrame) -> DataFrame:
            if where is not None or per:
                scores = scores.join(documents.select(*self.keys, *per), self.keys)
            order_by = [F.round("score", 9).desc(), *self.keys]
            return top_per_group(
                scores, ["query_text", *per], order_by, k, "result_rank"
            ).drop(*per)

        terms = queries.select(
            "query_text", F.explode(tokens("query_text")).alias("term")
        ).distinct()
        first_terms = [row.term for row in terms.take(FEW_TERMS + 1)]
        if len(first_terms) <= FEW_TERMS:
            postings = self.postings().filter(F.col("term").isin(first_terms))
            results = select_top_k(
                self._scores(
                    self._gains(postings.join(self._weighted(terms, postings), "term"))
                )
            )
        else:
            results = self._search_many(terms, select_top_k)
        return lookup_join(results, documents, self.keys, "inner")

    def entries_of(self, documents: DataFrame) -> DataFrame:
        """Build the index rows. Terms are counted by run-length encoding each document's sorted tokens, with no shuffle.

        A sentinel boundary at index -1 precedes the first run and produces the document row, whose term is null.
        Files are sorted by term, so reading a few terms or only the document rows can skip most Parquet pages.
        """
        id_columns = self.keys
        if self.version:
            documents = latest_per_key(documents, self.keys, self.version)
            id_columns = [*self.keys, self.version]
        attributes = documents.drop(*id_columns, "text").columns
        words, bounds, run_index, run_end = map(
            F.col, ("_words", "_bounds", "_run", "_end")
        )
        run_ends = F.transform(
            words, lambda word, i: F.when(~word.eqNullSafe(F.get(words, i + 1)), i)
        )
        runs = (
            compute_once(documents, "_words", F.sort_array(tokens("text")))
            .withColumn("_bounds", F.array_prepend(F.array_compact(run_ends), -1))
            .select("*", F.posexplode_outer(bounds).alias("_run", "_end"))
        )
        return runs.select(
            *id_columns,
            F.get(words, run_end).alias("term"),
            (run_end - F.get(bounds, run_index - 1)).cast("bigint").alias("term_count"),
            F.size(words).cast("bigint").alias("doc_length"),
            *(F.when(run_index == 0, F.col(name)).alias(name) for name in attributes),
        ).sortWithinPartitions("term")

    def _search_many(self, terms: DataFrame, select_top_k: Step) -> DataFrame:
        """Search a large query batch, pruning documents that cannot reach a query's top k."""
        terms = materialize(self._weighted(terms, self.postings()), "terms")
        matches = materialize(self._matches(terms), "matches")
        is_short_document = F.size("hits") <= SHORT_DOCUMENT
        is_short_query = F.size("terms") <= SHORT_QUERY

        def search_term_sets(queries: DataFrame) -> DataFrame:
            queries = materialize(queries, "queries")
            results = [
                self._by_combinations(
                    queries.filter(is_short_query),
                    matches.filter(is_short_document),
                    select_top_k,
                )
            ]
            for query_subset, match_subset in (
                (queries.filter(is_short_query), matches.filter(~is_short_document)),
                (queries.filter(~is_short_query), matches),
            ):
                if not (query_subset.isEmpty() or match_subset.isEmpty()):
                    results.append(
                        self._by_rare_terms(query_subset, match_subset, select_top_k)
                    )
            return select_top_k(
                union_by_name(results)
                .groupBy("query_text", *self.keys)
                .agg(F.max("score").alias("score"))
            )

        return _search_distinct_term_sets(terms, search_term_sets)

    def _matches(self, terms: DataFrame) -> DataFrame:
        """Return the documents that contain any weighted query term, with ``hits`` (term, gain) sorted by term."""
        term_idfs = terms.select("term", "idf").distinct()
        hits = self._gains(
            salted_join(
                self.postings().dropna(subset=self.keys),
                term_idfs,
                "term",
                self.keys[0],
            )
        )
        hits = (
            hits.repartition(*self.keys)
            .groupBy(*self.keys, "term")
            .agg(F.sum("gain").alias("gain"))
        )
        return hits.groupBy(*self.keys).agg(
            F.sort_array(F.collect_list(F.struct("term", "gain"))).alias("hits")
        )

    def _by_combinations(
        self, queries: DataFrame, matches: DataFrame, select_top_k: Step
    ) -> DataFrame:
        """Return each query's top-k documents for every combination of its terms, scored on that combination.

        A document can only reach a query's top k if it is in the top k for the exact set of terms they share. Its
        score for that set is both its maximum over all combinations and its full score. Combinations are ranked once
        for all queries, so the number of candidates per query does not grow with document frequency.
        """

        def expand_combinations(combinations: Column, hit: Column) -> Column:
            def append_hit(combination: Column) -> Column:
                shared_terms = F.concat_ws(" ", combination.shared, hit.term)
                return F.struct(
                    shared_terms.alias("shared"),
                    (combination.score + hit.gain).alias("score"),
                )

            return F.concat(combinations, F.transform(combinations, append_hit))

        no_terms = F.lit(None).cast("string").alias("shared")
        combinations = F.aggregate(
            "hits",
            F.array(F.struct(no_terms, F.lit(0.0).alias("score"))),
            expand_combinations,
        )
        scores = matches.select(
            *self.keys, F.inline(combinations).alias("query_text", "score")
        )
        top_docs = select_top_k(
            scores.filter(F.isnotnull("query_text"))
        ).withColumnRenamed("query_text", "shared")
        top_docs = materialize(top_docs.drop("result_rank"), "leaders")

        # Extend each query's combinations one term at a time, pruning those that occur in no document.
        doc_combinations = top_docs.select("shared").distinct()
        max_size = matches.agg(F.max(F.size("hits"))).first()[0] or 0
        by_size = [_extend_shared_terms(queries.select("*", no_terms))]
        while len(by_size) < max_size:
            by_size.append(
                _extend_shared_terms(
                    lookup_join(by_size[-1], doc_combinations, "shared", "left_semi")
                )
            )
        return lookup_join(union_by_name(by_size), top_docs, "shared", "inner").select(
            "query_text", *self.keys, "score"
        )

    def _by_rare_terms(
        self, queries: DataFrame, matches: DataFrame, select_top_k: Step
    ) -> DataFrame:
        """Score the documents that contain one of a query's rare terms or rank in the top k for its common terms.

        A document with none of a query's rare terms is scored on the common terms alone, so it can only qualify if
        it is in the top k for those. Queries with the same common terms share one pass over the long posting lists.
        """
        hits = explode_structs(matches, "hits", self.keys)
        term_rarity = hits.groupBy("term").agg(
            (F.count("*") <= matches.count() ** 0.5).alias("is_rare")
        )
        terms = materialize(
            lookup_join(_explode_terms(queries), term_rarity, "term", "inner"), "terms"
        )
        is_rare = F.col("is_rare")

        def search_common_terms(queries: DataFrame) -> DataFrame:
            return select_top_k(
                self._scores(
                    salted_join(hits, _explode_terms(queries), "term", self.keys[0])
                )
            )

        common_top_docs = _search_distinct_term_sets(
            terms.filter(~is_rare), search_common_terms
        )
        rare_term_hits = terms.filter(is_rare).join(hits, "term")
        candidates = union_by_name(
            df.select("query_text", *self.keys)
            for df in (common_top_docs, rare_term_hits)
        )
        candidate_terms = candidates.distinct().join(terms, "query_text")
        return self._scores(hits.join(candidate_terms, ["term", *self.keys]))

    def _scores(self, hits: DataFrame) -> DataFrame:
        return hits.groupBy("query_text", *self.keys).agg(F.sum("gain").alias("score"))

    def _weighted(self, terms: DataFrame, postings: DataFrame) -> DataFrame:
        weights = (
            postings.groupBy("term")
            .agg(F.count("*").alias("doc_count"))
            .withColumn("idf", self._idf())
        )
        return lookup_join(terms, weights, "term", "inner")

    def _gains(self, hits: DataFrame) -> DataFrame:
        """Add ``gain``, the term's BM25 score contribution, to postings joined with IDF-weighted query terms."""
        term_freq = F.col("term_count")
        relative_length = F.col("doc_length") / self._corpus().mean_length
        gain = (
            F.col("idf")
            * (K1 + 1)
            * term_freq
            / (term_freq + K1 * (1 - B + B * relative_length))
        )
        return hits.withColumn("gain", gain)

    def _corpus(self) -> Column:
        stats = F.struct(
            F.count("*").alias("documents"), F.avg("doc_length").alias("mean_length")
        )
        return self.documents().select(stats).scalar()

    def _idf(self) -> Column:
        return F.log(
            1
            + (self._corpus().documents - F.col("doc_count") + 0.5)
            / (F.col("doc_count") + 0.5)
        )


def _search_distinct_term_sets(terms: DataFrame, search_fn: Step) -> DataFrame:
    """Search each distinct term set once, then join the results back to every query with that set."""
    queries = terms.groupBy("query_text").agg(
        F.sort_array(F.collect_list("term")).alias("terms")
    )
    queries = queries.withColumn("term_set", F.array_join("terms", " "))
    results = search_fn(
        queries.select(F.col("term_set").alias("query_text"), "terms").distinct()
    )
    results = results.withColumnRenamed("query_text", "term_set")
    return lookup_join(queries.drop("terms"), results, "term_set", "inner").drop(
        "term_set"
    )


def _explode_terms(queries: DataFrame) -> DataFrame:
    return queries.select("query_text", F.explode("terms").alias("term"))


def _extend_shared_terms(queries: DataFrame) -> DataFrame:
    """Emit one row per term in the sorted ``terms``, appending it to ``shared`` and keeping only the later terms."""
    return queries.select("*", F.posexplode("terms").alias("at", "term")).select(
        "query_text",
        F.concat_ws(" ", "shared", "term").alias("shared"),
        F.slice("terms", F.col("at") + 2, F.size("terms")).alias("terms"),
    )
