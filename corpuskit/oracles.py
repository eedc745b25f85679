"""DuckDB SQL that states what a job returns, keyed by job name, with the result's key columns.

The statements live beside the code of each job as module constants; this module only gathers
them. Each runs over the input tables registered as DuckDB views under their table names.
"""

from __future__ import annotations

from corpuskit.plans import language_model as lm
from corpuskit.plans import parallel, reviews, sentences, trees, vectors

# job name -> (reference SQL, key columns of its result)
ORACLES: dict[str, tuple[str, tuple[str, ...]]] = {
    "token_counts": (lm.SPLIT_TOKEN_COUNTS_SQL, ("split", "token")),
    "vocab_by_frequency": (lm.TRAINING_VOCAB_SQL, ("token",)),
    "token_sequence": (lm.TOKEN_SEQUENCE_SQL, ("split", "pos")),
    "encode_known_tokens": (lm.KNOWN_TOKEN_IDS_SQL, ("line_id",)),
    "next_word_windows": (lm.TRAINING_WINDOWS_SQL, ("step", "lane")),
    "prepare_language_model": (lm.PREPARED_WINDOWS_SQL, ("split", "step", "lane")),
    "bigram_language_model": (lm.BIGRAM_LOSSES_SQL, ("split", "pos")),
    "evaluate_language_model": (lm.SPLIT_PERPLEXITY_SQL, ("split",)),
    "heldout_perplexity": (lm.HELDOUT_PERPLEXITY_SQL, ("split",)),
    "tokenize_text": (parallel.TOKENIZED_LINES_SQL, ("line_id",)),
    "vocab_top_k": (parallel.CAPPED_VOCAB_SQL, ("lang", "id")),
    "encode_tokens": (parallel.ENCODED_LINES_SQL, ("line_id",)),
    "decode_ids": (parallel.DECODED_LINES_SQL, ("line_id",)),
    "align_parallel": (parallel.ALIGNED_PAIRS_SQL, ("split", "line_no")),
    "assign_buckets": (parallel.PAIR_BUCKETS_SQL, ("split", "line_no")),
    "prepare_parallel_corpus": (parallel.PREPARED_PAIRS_SQL, ("split", "line_no")),
    "seq2seq_features": (parallel.SEQ2SEQ_FEATURES_SQL, ("split", "line_no")),
    "bucket_distribution": (parallel.BUCKET_SHARES_SQL, ("bucket",)),
    "vocab_file_roundtrip": (parallel.VOCAB_FILES_SQL, ("lang", "id")),
    "id_lines_roundtrip": (parallel.ID_LINES_SQL, ("split", "lang", "line_no")),
    "unknown_token_rate": (parallel.UNKNOWN_RATE_SQL, ("lang", "split")),
    "bucket_padding": (parallel.BUCKET_PADDING_SQL, ("split", "bucket")),
    "vocab_coverage": (parallel.VOCAB_COVERAGE_SQL, ("lang", "max_size")),
    "load_word_vectors": (vectors.KEPT_VECTORS_SQL, ("token",)),
    "lookup_embeddings": (vectors.TOKEN_VECTORS_SQL, ("line_id", "pos")),
    "pair_similarity": (vectors.PAIR_SIMILARITY_SQL, ("probe_id",)),
    "similarity_probe": (vectors.PROBE_SCORE_SQL, ("n_probes",)),
    "nearest_words": (vectors.NEAREST_WORDS_SQL, ("token", "rank")),
    "accuracy": (vectors.GROUP_ACCURACY_SQL, ("group",)),
    "cross_entropy": (vectors.MEAN_CROSS_ENTROPY_SQL, ("n",)),
    "greedy_decode": (vectors.GREEDY_IDS_SQL, ("word_id",)),
    "vector_stats": (vectors.VALUE_HISTOGRAM_SQL, ("bin",)),
    "mean_embedding": (vectors.SENTENCE_MEANS_SQL, ("line_id",)),
    "ingest_reviews": (reviews.INGESTED_CORPUS_SQL, ("review_id",)),
    "corpus_csv_roundtrip": (reviews.CSV_ROWS_SQL, ("review_id",)),
    "export_label_lines": (reviews.LABEL_LINES_SQL, ("review_id",)),
    "corpus_profile": (reviews.CORPUS_PROFILE_SQL, ("split",)),
    "heavy_hitter_tokens": (reviews.TOP_TOKENS_SQL, ("token",)),
    "polarity_words": (reviews.POLARITY_WORDS_SQL, ("term",)),
    "bag_of_words": (reviews.BAG_OF_WORDS_SQL, ("review_id", "term")),
    "tfidf": (reviews.TFIDF_SQL, ("review_id", "term")),
    "clean_text": (sentences.CLEANED_LINES_SQL, ("line_id",)),
    "ngram_vocab": (sentences.NGRAM_VOCAB_SQL, ("n", "gram")),
    "prepare_review_classification": (sentences.PREPARED_REVIEWS_SQL, ("review_id",)),
    "materialize_prepared_splits": (sentences.PREPARED_VARIANTS_SQL, ("max_n", "split")),
    "merge_corpora": (sentences.MERGED_CORPORA_SQL, ()),
    "read_polarity_lines": (sentences.POLARITY_EXAMPLES_SQL, ("line_id",)),
    "expand_ngrams": (sentences.SENTENCE_NGRAMS_SQL, ("line_id", "n")),
    "mask_rare_ngrams": (sentences.MASKED_GRAMS_SQL, ("line_id",)),
    "pad_sequences": (sentences.PADDED_WORDS_SQL, ("line_id",)),
    "vocab_first_seen": (sentences.FIRST_SEEN_SQL, ("token",)),
    "read_sentiment_trees": (trees.PARSED_TREES_SQL, ("line_id",)),
    "encode_labels": (trees.BINARY_LABELS_SQL, ("line_id",)),
    "vocab_min_count": (trees.TREE_VOCAB_SQL, ("token",)),
    "prepare_tree_sentiment": (trees.TREE_EXAMPLES_SQL, ("line_id",)),
}

ORACLE_SQL: dict[str, str] = {name: sql for name, (sql, _) in ORACLES.items()}
