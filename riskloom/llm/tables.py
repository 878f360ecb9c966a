"""The corpus tables and their declared schemas."""

from riskloom.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")
PAGES = Table("pages", "page_id bigint, url string, html string")
