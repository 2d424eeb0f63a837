"""DuckDB reference queries that produce the expected results of the note search jobs."""

from millrace.plans.sql import bm25_scores, elements, search_rank, tokens

NOTE_SEARCH_CORPUS = f"""
SELECT order_id, place AS note_no, e.note_type, customer_name, sales_region,
       'Order: ' || order_id || ' | Customer: ' || customer_name || ' | Region: ' || sales_region || ' | Status: '
       || status || ' | Priority: ' || priority || ' | Note Type: ' || e.note_type || ' | Content: ' || e.note_content
           AS combined_text
FROM {elements("sales_orders", "notes")}"""

_DOCUMENTS = f"SELECT * RENAME (combined_text AS text) FROM ({NOTE_SEARCH_CORPUS}) WHERE combined_text IS NOT NULL"

NOTE_SEARCH_INDEX = f"""
WITH corpus AS (SELECT order_id, note_no, {tokens("text")} AS words FROM ({_DOCUMENTS})),
postings AS (
    SELECT *, count(*) AS tf FROM (SELECT order_id, note_no, len(words) AS size, unnest(words) AS term FROM corpus)
    GROUP BY ALL)
SELECT term, count(*) AS doc_count, sum(tf)::BIGINT AS total_count, max(tf) AS max_count, avg(size) AS mean_doc_length,
       ln(1 + ((SELECT count(*) FROM corpus) - count(*) + 0.5) / (count(*) + 0.5)) AS idf
FROM postings GROUP BY term"""

# Both searches below read their queries from the `search_queries` table.
_SCORES = bm25_scores(_DOCUMENTS, "FROM search_queries")

NOTE_SEARCH = f"""
SELECT query_text, {search_rank("query_text", "order_id, note_no")}, order_id, note_no, note_type, score
FROM {_SCORES} QUALIFY result_rank <= 3"""

NOTE_SEARCH_FILTERED = f"""
SELECT query_text, sales_region, {search_rank("query_text, sales_region", "order_id, note_no")},
       order_id, note_no, score
FROM {_SCORES} WHERE note_type = 'escalation' QUALIFY result_rank <= 5"""
