"""Job entry points: each reads the input tables under ``root`` and returns the job's result.

Every function takes ``(spark, root)``, where ``root`` holds one ``<table>.parquet`` per table.
Jobs that store results (round trips, versioned tables, saved models, streams) write under the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.plans import bleu_differences as differences
from corpuskit.plans import language_model as lm
from corpuskit.plans import fluent_translation, models, parallel, regression, reviews, runs, sentences, translations, trees, vectors, word_translation
from corpuskit.plans.higher_order import higher_order_losses
from corpuskit.plans.near_copies import fold_groups, near_copy_groups, split_groups
from corpuskit.plans.sentence_alignment import align_sentences as align_by_length
from corpuskit.plans.subwords import encode_subwords, learn_merges
from corpuskit.plans.word_alignment import align_words as align_pairs
from corpuskit.session import materialized, work_path
from corpuskit.sources import fs
from corpuskit.sources.store import VersionedTable
from corpuskit.sources.tables import read_table
from corpuskit.streaming import run_metrics as stream


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


#: Part of every stored result's folder; raise it when a job's results change for the same input.
STORED_FORMAT = 5


def _stable(spark: SparkSession, name: str, root: str, table: str) -> str:
    """A work folder that is the same for every run over the same, unchanged input table, so a
    complete stored result is reused and a changed input gets a fresh folder."""
    tag = fs.fingerprint(spark, f"{root.rstrip('/')}/{table}.parquet")
    return work_path(spark, f"{name}/format-{STORED_FORMAT}/{tag}", fresh=False)


# --- language model ------------------------------------------------------------------------------

def token_counts(spark, root):
    """Occurrences of every white-space token in each split of the language-model text."""
    return lm.split_token_counts(_t(spark, root, "lm_lines"))


def vocab_by_frequency(spark, root):
    """The training vocabulary (tokens and <eos>) numbered from 0 by count descending, then token."""
    return lm.training_vocab(_t(spark, root, "lm_lines"))


def token_sequence(spark, root):
    """Each split as one numbered token sequence, lines in order, <eos> after every line."""
    return lm.token_sequence(_t(spark, root, "lm_lines"))


def encode_known_tokens(spark, root):
    """Each line's training-vocabulary ids in order, unknown tokens dropped so positions close up."""
    lines = _t(spark, root, "lm_lines")
    enc = lm.encode_known(lines, lm.training_vocab(lines, eos=False))
    return enc.select("line_id", "split", "ids")


def next_word_windows(spark, root):
    """Input and target windows of the encoded training sequence (20 lanes, 20 steps); fails if too short."""
    return lm.training_windows(_t(spark, root, "lm_lines"))


def prepare_language_model(spark, root):
    """Training vocabulary applied to every split, then next-word windows per split; stores the vocabulary."""
    return lm.prepare_language_model(_t(spark, root, "lm_lines"), vocab_path=work_path(spark, "lm_vocab"))


def bigram_language_model(spark, root):
    """Loss of every held-out token under an add-one bigram model fitted on the training text."""
    return lm.bigram_losses(_t(spark, root, "lm_lines")).select("split", "pos", "token", "history", "loss")


def evaluate_language_model(spark, root):
    """Scored positions and perplexity per split under the add-one bigram model."""
    return lm.evaluate_language_model(_t(spark, root, "lm_lines"))


def heldout_perplexity(spark, root):
    """Held-out perplexity per split, averaged over tokens and over sentences, overflow as infinity."""
    return lm.heldout_perplexity(lm.bigram_losses(_t(spark, root, "lm_lines")))


def higher_order_language_model(spark, root):
    """Loss of every held-out token under a five-token model with Kneser-Ney smoothing, which is saved."""
    return higher_order_losses(_t(spark, root, "lm_lines"), work_path(spark, "ngram_model"))


def fit_word_embeddings(spark, root):
    """A vector (50 values) learned from its neighbours for every training token seen at least five times."""
    return lm.fit_word_embeddings(_t(spark, root, "lm_lines"))


# --- parallel corpus ------------------------------------------------------------------------------

def tokenize_text(spark, root):
    """Tokens of each parallel line: punctuation split off, ASCII digits normalised to 0."""
    return parallel.tokenize(_t(spark, root, "parallel_lines")).select("line_id", "tokens")


def vocab_top_k(spark, root):
    """Capped vocabulary per language from training lines: four reserved symbols, then frequent tokens."""
    return parallel.vocabularies(_t(spark, root, "parallel_lines"), pairs_only=False)


def encode_tokens(spark, root):
    """Each parallel line's ids in token order, unknown tokens as _UNK."""
    lines = _t(spark, root, "parallel_lines")
    return parallel.encode_lines(lines, parallel.vocabularies(lines, pairs_only=False)).select("line_id", "ids")


def decode_ids(spark, root):
    """Encoded Japanese lines turned back into space-joined text."""
    lines = _t(spark, root, "parallel_lines")
    vocab = parallel.vocabularies(lines, pairs_only=False)
    return parallel.decode_lines(parallel.encode_lines(lines, vocab), vocab)


def align_parallel(spark, root):
    """English and Japanese lines paired by split and line number."""
    return parallel.align(_t(spark, root, "parallel_lines"))


def align_sentences(spark, root):
    """English and Japanese lines paired by length and order, whatever their line numbers."""
    return align_by_length(_t(spark, root, "parallel_lines"))


def assign_buckets(spark, root):
    """Token lengths of each aligned pair and the first length bucket that fits it (or none)."""
    return parallel.assign_buckets(_t(spark, root, "parallel_lines"))


def prepare_parallel_corpus(spark, root):
    """Aligned pairs encoded with per-language vocabularies and bucketed; writes vocabulary and id files."""
    base = work_path(spark, "parallel")
    return parallel.prepare_parallel(_t(spark, root, "parallel_lines"), vocab_path=f"{base}/vocab",
                                     ids_path=f"{base}/ids")


def seq2seq_features(spark, root):
    """Encoder inputs, decoder inputs, shifted labels and loss weights of each bucketed pair."""
    return parallel.seq2seq_features(parallel.prepare_parallel(_t(spark, root, "parallel_lines")))


def bucket_distribution(spark, root):
    """Size, share and cumulative share of each length bucket among training pairs."""
    return parallel.bucket_distribution(_t(spark, root, "parallel_lines"))


def sample_bucket_batches(spark, root):
    """Seeded training batches: a bucket per step in proportion to its size, rows drawn with replacement."""
    prepared = parallel.prepare_parallel(_t(spark, root, "parallel_lines"))
    return parallel.sample_bucket_batches(prepared, seed=17)


def collate_batches(spark, root):
    """Stored sampled batches turned into time-major vectors per step, side and time."""
    prepared = parallel.prepare_parallel(_t(spark, root, "parallel_lines"))
    path = work_path(spark, "batches")
    parallel.sample_bucket_batches(prepared, seed=17).write.mode("overwrite").parquet(path)
    return parallel.collate_batches(spark.read.parquet(path), parallel.seq2seq_features(prepared))


def _translation_tables(spark, root):
    base = _stable(spark, "translation_model", root, "parallel_lines")
    return VersionedTable(spark, f"{base}/vocabulary"), VersionedTable(spark, f"{base}/probabilities")


def train_translation_model(spark, root):
    """How likely each English token is translated by each Japanese token, learned from aligned lines
    and saved with both vocabularies."""
    vocabulary, probabilities = _translation_tables(spark, root)
    lines = _t(spark, root, "parallel_lines")
    vocab = vocabulary.commit(parallel.vocabularies(lines))
    return probabilities.commit(word_translation.fit(parallel.prepare_parallel(lines), vocab))


def align_words(spark, root):
    """The English word behind every Japanese word of the training pairs, by word order and translations."""
    vocabulary, probabilities = _translation_tables(spark, root)
    if probabilities.latest_version() is None:
        train_translation_model(spark, root)
    return align_pairs(parallel.prepare_parallel(_t(spark, root, "parallel_lines")), vocabulary.read(), probabilities.read())


def prepare_subword_corpus(spark, root):
    """Every parallel line as subword ids that spell it exactly; the merges of each language are stored."""
    lines = _t(spark, root, "parallel_lines")
    merges = materialized(learn_merges(lines.where("split = 'train'")), "subword_merges")
    return encode_subwords(lines, merges)


def translate_corpus(spark, root):
    """Every English line translated token by token with the saved model, with its BLEU-2 score."""
    vocabulary, probabilities = _translation_tables(spark, root)
    if probabilities.latest_version() is None:
        train_translation_model(spark, root)
    lines = _t(spark, root, "parallel_lines")
    out = word_translation.translate(lines, vocabulary.read(), probabilities.read())
    return materialized(out, "corpus_translations")


def translate_fluently(spark, root):
    """Every English line in the Japanese words that satisfy the saved translation model and a language model best."""
    vocabulary, probabilities = _translation_tables(spark, root)
    if probabilities.latest_version() is None:
        train_translation_model(spark, root)
    lines = _t(spark, root, "parallel_lines")
    prepared = parallel.prepare_parallel(lines)
    return materialized(fluent_translation.translate_fluently(lines, prepared, vocabulary.read(), probabilities.read()), "fluent_translations")


def translate_with_user_model(spark, root, score_batch, run_id: int = 0, batch_size: int = 64):
    """Translate every English line with a user batch scoring function, decode greedily and store
    the hypotheses as a table shaped like ``translations``, ready for BLEU scoring.

    ``score_batch`` receives a list of encoded source arrays and returns, per source, a 2-D array of
    scores (positions by Japanese ids). Sources are encoded with the English vocabulary of the
    prepared parallel corpus; ids are decoded with its Japanese vocabulary.
    """
    lines = _t(spark, root, "parallel_lines")
    vocab = parallel.vocabularies(lines)
    enc = parallel.encode_lines(lines.filter(F.col("lang") == "en"), vocab)
    sources = enc.select("split", "line_no", F.col("ids").alias("src_ids"))
    hyps = parallel.translate(sources, vocab, score_batch, batch_size=batch_size)
    out = hyps.select(F.xxhash64(F.lit(run_id), "split", "line_no").alias("hyp_id"), F.lit(run_id).cast("long").alias("run_id"),
                      "split", "line_no", "hypothesis", F.current_timestamp().alias("decoded_at"))
    path = work_path(spark, "user_translations")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bucket_padding(spark, root):
    """Share of padding in the model inputs of each split and length bucket."""
    return parallel.bucket_padding(parallel.prepare_parallel(_t(spark, root, "parallel_lines")))


def vocab_coverage(spark, root):
    """Share of each language's training tokens covered by capped vocabularies of several sizes."""
    return parallel.vocab_coverage(_t(spark, root, "parallel_lines"))


def unknown_token_rate(spark, root):
    """Share of tokens outside the capped training vocabulary, per language and split."""
    return parallel.unknown_token_rate(_t(spark, root, "parallel_lines"))


def vocab_file_roundtrip(spark, root):
    """Each language's vocabulary written one token per line and read back by line number."""
    lines = _t(spark, root, "parallel_lines")
    path = work_path(spark, "vocab_files")
    parallel.write_vocab_files(parallel.vocabularies(lines), path)
    return parallel.read_vocab_files(spark, path, ["en", "ja"])


def id_lines_roundtrip(spark, root):
    """Encoded parallel lines written as id files per split and language, read back in line order."""
    lines = _t(spark, root, "parallel_lines")
    path = work_path(spark, "id_lines")
    parallel.write_id_lines(parallel.encode_lines(lines, parallel.vocabularies(lines)), path)
    return parallel.read_id_lines(spark, path, lines)


# --- translations ------------------------------------------------------------------------------------

def sentence_bleu(spark, root):
    """Sentence BLEU-2 of every decoded hypothesis against its Japanese reference line."""
    s = translations.sentence_bleu(_t(spark, root, "translations"), _t(spark, root, "parallel_lines"))
    return s.drop("split")


def bleu_summary(spark, root):
    """Geometric and arithmetic means of sentence BLEU per run and split."""
    s = translations.sentence_bleu(_t(spark, root, "translations"), _t(spark, root, "parallel_lines"))
    return translations.bleu_summary(s)


def evaluate_translations(spark, root):
    """BLEU summary per run over each line's latest decoded hypothesis."""
    return translations.evaluate_translations(_t(spark, root, "translations"), _t(spark, root, "parallel_lines"))


def bleu_differences(spark, root):
    """How much better each run translates than each other one on the same lines, with a 95% interval."""
    return differences.bleu_differences(_t(spark, root, "translations"), _t(spark, root, "parallel_lines"))


def latest_translations(spark, root):
    """The latest decode per run and source line, merged into a stored table."""
    table = translations.decode_table(spark, _stable(spark, "latest_translations", root, "translations"))
    out = translations.merge_latest(table, _t(spark, root, "translations"))
    return out.select("run_id", "split", "line_no", "hyp_id", "hypothesis", "decoded_at", "n_decodes")


# --- run metrics -------------------------------------------------------------------------------------

def _reduced(spark, root):
    return runs.reduce_latest(_t(spark, root, "run_metrics"))


def upsert_run_metrics(spark, root):
    """Raw run logs merged into a stored table holding the latest value per run, metric and step."""
    table = runs.log_table(spark, _stable(spark, "run_metrics", root, "run_metrics"))
    return runs.upsert(table, _t(spark, root, "run_metrics")).select(*runs.COLUMNS)


def run_summary(spark, root):
    """One overview row per training run: task, last step, values, log times, superseded rows."""
    return runs.run_summary(_t(spark, root, "run_metrics"))


def running_perplexity(spark, root):
    """Perplexity accumulated so far within each epoch of every language-model run."""
    return runs.running_perplexity(_reduced(spark, root))


def patience_stop(spark, root):
    """The step at which each run stops for lack of development-accuracy improvement."""
    return runs.patience_stop(_reduced(spark, root))


def rising_metric_stop(spark, root):
    """First checkpoint of each translation run whose mean dev perplexity tops the previous four."""
    return runs.rising_metric_stop(_reduced(spark, root))


def plateau_report(spark, root):
    """Translation checkpoints whose training perplexity tops the previous three, with the decayed rate."""
    return runs.plateau_report(_reduced(spark, root))


def checkpoint_rollup(spark, root):
    """Mean cost and perplexity of each complete block of 200 steps of language-model runs."""
    return runs.checkpoint_rollup(_reduced(spark, root))


def run_metrics_report(spark, root):
    """Per-bucket perplexity report per translation checkpoint, also written as one CSV per run."""
    report = runs.metrics_report(_reduced(spark, root))
    runs.write_report_csv(report, work_path(spark, "run_reports"))
    return report


def compare_runs(spark, root):
    """Run reports read back from CSV as one long table of series aligned on step."""
    raw = _t(spark, root, "run_metrics")
    path = work_path(spark, "run_reports")
    runs.write_report_csv(runs.metrics_report(runs.reduce_latest(raw)), path)
    return runs.compare_runs(runs.read_report_csv(spark, path), raw)


def fit_linear(spark, root):
    """Least-squares line of each run's metric against step, with half mean squared error."""
    return runs.fit_linear(_reduced(spark, root))


def smoothed_metrics(spark, root):
    """Every metric of every run smoothed over its steps, for charts."""
    return runs.smoothed_metrics(_reduced(spark, root))


def run_throughput(spark, root):
    """How fast each training run went, in words per second or seconds per step, and where it was slowest."""
    return runs.run_throughput(_reduced(spark, root))


def rank_runs(spark, root):
    """Training runs ranked by their best held-out result, with the step that reached it."""
    return runs.rank_runs(_reduced(spark, root))


def _run_log_files(spark, root):
    """Folder and name pattern of the run log's files, for a table that is one file or many."""
    table = f"{root.rstrip('/')}/run_metrics.parquet"
    return (table, "*.parquet") if fs.is_folder(spark, table) else (root, "run_metrics.parquet")


def stream_run_metrics_latest(spark, root):
    """The run log read as a stream into a stored latest-value table that survives restarts."""
    base = _stable(spark, "stream_latest", root, "run_metrics")
    folder, names = _run_log_files(spark, root)
    return stream.stream_latest(spark, folder, f"{base}/table", f"{base}/checkpoint", name_glob=names)


def stream_checkpoint_rollup(spark, root):
    """The run log read as a stream into stored block roll-ups of language-model runs."""
    base = _stable(spark, "stream_rollup", root, "run_metrics")
    folder, names = _run_log_files(spark, root)
    return stream.stream_rollup(spark, folder, f"{base}/tables", f"{base}/checkpoint", name_glob=names)


# --- word vectors --------------------------------------------------------------------------------------

def _kept(spark, root):
    return vectors.validate_vectors(_t(spark, root, "word_vectors"))[0]


def load_word_vectors(spark, root):
    """Well-formed 50-value vectors, one per token; malformed and repeated lines are quarantined."""
    kept, quarantine = vectors.validate_vectors(_t(spark, root, "word_vectors"))
    quarantine.write.mode("overwrite").parquet(work_path(spark, "word_vector_quarantine"))
    return kept.select("token", "word_id", "vector")


def lookup_embeddings(spark, root):
    """The vector of every token position of the language-model lines (<unk> for unknown words)."""
    return vectors.lookup_embeddings(_t(spark, root, "lm_lines"), _kept(spark, root))


def pair_similarity(spark, root):
    """Cosine similarity of both word pairs of every probe."""
    return vectors.pair_similarity(_t(spark, root, "probes"), _kept(spark, root))


def similarity_probe(spark, root):
    """Number of probes whose first pair is more similar than the second."""
    return vectors.similarity_probe(vectors.pair_similarity(_t(spark, root, "probes"), _kept(spark, root)))


def nearest_words(spark, root):
    """The ten words most similar to every word of the vector file."""
    return vectors.nearest_words(_kept(spark, root))


def _upper_group():
    return F.when(F.col("token").rlike(r"\p{Lu}"), F.lit("upper")).otherwise(F.lit("lower"))


def accuracy(spark, root):
    """Examples and share predicted correctly, per token case group and overall."""
    return vectors.accuracy(vectors.scored_examples(_t(spark, root, "word_vectors")), _upper_group())


def cross_entropy(spark, root):
    """Mean softmax cross-entropy of the examples read from the vector file."""
    return vectors.cross_entropy(vectors.scored_examples(_t(spark, root, "word_vectors")))


def greedy_decode(spark, root):
    """Best id per position of each score row, cut before the first end symbol."""
    return vectors.greedy_decode(_t(spark, root, "word_vectors"))


def project_embeddings(spark, root):
    """Word vectors projected on their first two principal components."""
    return vectors.project_embeddings(_kept(spark, root))


def vector_stats(spark, root):
    """Fixed-width histogram, zero share and range of every logged vector value."""
    return vectors.vector_stats(_t(spark, root, "word_vectors"))


def mean_embedding(spark, root):
    """Each polarity sentence as the mean of its words' vectors."""
    return vectors.mean_embedding(_t(spark, root, "polarity_lines"), _kept(spark, root))


# --- reviews ---------------------------------------------------------------------------------------

def _corpus(spark, root):
    return reviews.parse_reviews(_t(spark, root, "reviews"))[0]


def ingest_reviews(spark, root):
    """The raw review dump stored as a corpus partitioned by split, invalid paths quarantined."""
    return reviews.ingest_reviews(spark, _t(spark, root, "reviews"), _stable(spark, "reviews", root, "reviews"))


def corpus_csv_roundtrip(spark, root):
    """The review corpus written as a quoted UTF-8 CSV and read back unchanged."""
    return reviews.csv_roundtrip(_corpus(spark, root), work_path(spark, "corpus_csv"))


def export_label_lines(spark, root):
    """Labelled reviews as one-line texts with a label marker, written one file per split."""
    return reviews.export_label_lines(_corpus(spark, root), work_path(spark, "label_lines"))


def corpus_profile(spark, root):
    """Documents, empty documents, longest document and distinct tokens per review split."""
    return reviews.corpus_profile(_corpus(spark, root))


def approx_distinct_tokens(spark, root):
    """HyperLogLog estimate of distinct tokens per review split."""
    return reviews.approx_distinct_tokens(_corpus(spark, root))


def approx_review_length_quantiles(spark, root):
    """Approximate review-length quantiles per split, exact maximum."""
    return reviews.approx_length_quantiles(_corpus(spark, root))


def heavy_hitter_tokens(spark, root):
    """The 100 most frequent lower-cased review tokens with their counts."""
    return reviews.heavy_hitters(_corpus(spark, root))


def bag_of_words(spark, root):
    """Per review, counts of the corpus's 10,000 most frequent terms."""
    return reviews.bag_of_words(_corpus(spark, root))


def tfidf(spark, root):
    """Smoothed, unit-length TF-IDF weights of each review's frequent terms."""
    return reviews.tfidf(_corpus(spark, root))


def ngram_vocab(spark, root):
    """Per order, the most frequent grams of the cleaned training reviews."""
    return sentences.ngram_vocab(_corpus(spark, root))


def prepare_review_classification(spark, root):
    """Labelled reviews as 300 n-gram ids per split; stores vocabularies and rows."""
    base = work_path(spark, "review_prep")
    corpus = _corpus(spark, root)
    cleaned = sentences.cleaned_reviews(corpus).persist(StorageLevel.MEMORY_AND_DISK)
    out = sentences.prepare_reviews(corpus, vocab_path=f"{base}/vocab", cleaned=cleaned)
    out.write.mode("overwrite").partitionBy("split").parquet(f"{base}/rows")
    cleaned.unpersist()
    return spark.read.parquet(f"{base}/rows").select("review_id", "split", "label", "ids")


def materialize_prepared_splits(spark, root):
    """Prepared rows stored per n-gram variant, complete variants skipped; row counts per split."""
    return sentences.materialize_variants(_corpus(spark, root), _stable(spark, "prepared_splits", root, "reviews"))


def merge_corpora(spark, root):
    """Polarity sentences and labelled review rows in one table, duplicates kept."""
    return sentences.merge_corpora(_t(spark, root, "polarity_lines"), _t(spark, root, "reviews"))


def _review_models(spark, root):
    return models.ModelStore(spark, _stable(spark, "review_models", root, "reviews"))


def train_review_classifier(spark, root):
    """A review sentiment classifier fitted on training reviews, saved, and applied to test reviews."""
    corpus = reviews.labelled(_corpus(spark, root))
    model = models.fit_text_classifier(corpus.filter(F.col("split") == "train"),
                                       _review_models(spark, root).new_folder(), label_col="target")
    test = corpus.filter(F.col("split") == "test").drop("label").withColumnRenamed("target", "label")
    return models.score_text(model, test, ["review_id", "label"])


def score_reviews(spark, root):
    """Every valid review scored with the latest saved review classifier."""
    store = _review_models(spark, root)
    model = store.load()
    if model is None:
        train_review_classifier(spark, root)
        model = store.load()
    scored = models.score_text(model, _corpus(spark, root), ["review_id", "split"])
    path = work_path(spark, "review_scores")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def polarity_words(spark, root):
    """The words that set positive reviews apart from negative ones, and how surely."""
    return reviews.polarity_words(_corpus(spark, root))


def movie_opinions(spark, root):
    """How well reviewers like each movie, by labels and, without one, by the saved classifier."""
    return reviews.movie_opinions(_corpus(spark, root), score_reviews(spark, root))


def select_ngram_order(spark, root):
    """Review classifiers over words, pairs and triples compared on held-back reviews; the best is saved."""
    rows = reviews.labelled(_corpus(spark, root)).select("review_id", "split", "text", F.col("target").alias("label"))
    store = models.ModelStore(spark, _stable(spark, "ngram_order_models", root, "reviews"))
    return models.select_ngram_order(rows.where("split = 'train'"), rows.where("split = 'test'"), "review_id", store)


# --- sentences ---------------------------------------------------------------------------------------

def read_polarity_lines(spark, root):
    """Labelled polarity examples with one-hot labels and stripped text."""
    return sentences.read_polarity(_t(spark, root, "polarity_lines"))


def clean_text(spark, root):
    """Polarity sentences cleaned for classification."""
    return sentences.clean_lines(_t(spark, root, "polarity_lines"))


def expand_ngrams(spark, root):
    """All word n-grams of orders 1 to 3 of each sentence."""
    return sentences.expand_ngrams(_t(spark, root, "polarity_lines"))


def mask_rare_ngrams(spark, root):
    """Each sentence's grams of all orders, rare ones replaced by oov."""
    return sentences.mask_rare_ngrams(_t(spark, root, "polarity_lines"))


def pad_sequences(spark, root):
    """Each sentence's words cut and right-padded to the longest sentence."""
    return sentences.pad_sequences(_t(spark, root, "polarity_lines"))


def split_dataset(spark, root):
    """Seeded train, validation and test sets of exact sizes."""
    return sentences.split_dataset(_t(spark, root, "polarity_lines"))


def split_without_leaks(spark, root):
    """Hold-out sets of the sentence corpus that no sentence shares with a copy or near-copy of itself."""
    return split_groups(near_copy_groups(_t(spark, root, "polarity_lines")))


def cross_validate_classifier(spark, root):
    """The polarity of every sentence by a classifier that saw neither it nor its near-copies."""
    lines = _t(spark, root, "polarity_lines")
    labelled = lines.select("line_id", "text", sentences.polarity_label().alias("label"))
    folds = fold_groups(near_copy_groups(lines)).select("line_id", "fold")
    return models.cross_validate(materialized(labelled.join(folds, "line_id"), "folded_lines"))


def epoch_batches(spark, root):
    """Shuffled batches of 64 sentences for three epochs."""
    return sentences.epoch_batches(_t(spark, root, "polarity_lines"), seed=5)


def vocab_first_seen(spark, root):
    """Words of the cleaned sentences numbered from 1 in order of first appearance."""
    return sentences.vocab_first_seen(_t(spark, root, "polarity_lines"))


def _polarity_split(spark, root):
    lines = _t(spark, root, "polarity_lines")
    labelled = lines.select("line_id", "text", sentences.polarity_label().alias("label"))
    # many lines can come from a short file, so neither side goes whole to every task
    return labelled.hint("merge").join(sentences.split_dataset(lines), "line_id")


def fit_text_classifier(spark, root):
    """A polarity classifier fitted on the training split, saved, and applied to the test split."""
    rows = _polarity_split(spark, root)
    model = models.fit_text_classifier(rows.filter(F.col("split") == "train"), work_path(spark, "polarity_model"))
    return models.score_text(model, rows.filter(F.col("split") == "test"), ["line_id", "label"])


def regression_text_classifier(spark, root):
    """The polarity of the test sentences by a regularised logistic regression that weighs all words together."""
    train, val, test = (_polarity_split(spark, root).where(F.col("split") == s) for s in ("train", "val", "test"))
    model = regression.fit_regression_classifier(train, val, work_path(spark, "regression_model"))
    return regression.score_regression(model, test, ["line_id", "label"])


def corpus_transfer(spark, root):
    """How well a sentiment classifier fitted on reviews, sentences or trees predicts each of the three."""
    def rows(corpus: str, table, key: str, label: str):
        return table.select(F.lit(corpus).alias("corpus"), F.col(key).alias("id"), "split", "text", F.col(label).alias("label"))

    good = trees.parse_trees(_t(spark, root, "tree_lines"))[0]
    labelled_trees = good.select("line_id", "split", "text").join(trees.encode_labels(good), "line_id")
    corpora = rows("reviews", reviews.labelled(_corpus(spark, root)), "review_id", "target").union(
        rows("sentences", _polarity_split(spark, root), "line_id", "label")).union(rows("trees", labelled_trees, "line_id", "label_index"))
    return models.transfer_accuracy(corpora, ["reviews", "sentences", "trees"], work_path(spark, "transfer_models"))


def fit_embedding_classifier(spark, root):
    """A one-hidden-layer network over mean word vectors, fitted, saved and applied to the test split."""
    rows = _polarity_split(spark, root)
    kept = vectors.validate_vectors(_t(spark, root, "review_vectors"))[0]
    emb = vectors.mean_embedding(_t(spark, root, "polarity_lines"), kept)
    emb = emb.withColumn("embedding", F.coalesce("embedding", F.array_repeat(F.lit(0.0), vectors.DIM)))
    # the split and the mean vectors feed three subsets and several fits: build them once
    data = materialized(rows.join(emb, "line_id"), "embedded_lines")
    model = models.fit_embedding_classifier(data.filter(F.col("split") == "train"), data.filter(F.col("split") == "val"))
    model.write().overwrite().save(work_path(spark, "embedding_classifier"))
    return models.score_embeddings(model, data.filter(F.col("split") == "test"), ["line_id", "label"])


# --- sentiment trees ---------------------------------------------------------------------------------

def read_sentiment_trees(spark, root):
    """Root label and leaf text of well-formed trees; malformed lines are quarantined."""
    good, bad = trees.parse_trees(_t(spark, root, "tree_lines"))
    bad.write.mode("overwrite").parquet(work_path(spark, "tree_quarantine"))
    return good


def encode_labels(spark, root):
    """Tree labels folded to two classes as an index and a one-hot pair."""
    return trees.encode_labels(trees.parse_trees(_t(spark, root, "tree_lines"))[0])


def vocab_min_count(spark, root):
    """The tree vocabulary: <PAD>, <UNK>, then training words seen more than ten times."""
    return trees.vocab_min_count(trees.parse_trees(_t(spark, root, "tree_lines"))[0])


def prepare_tree_sentiment(spark, root):
    """Two-class tree examples with the last 20 token ids, left-padded; stores the vocabulary."""
    good = trees.parse_trees(_t(spark, root, "tree_lines"))[0]
    return trees.prepare_tree_sentiment(good, vocab_path=work_path(spark, "tree_vocab"))
