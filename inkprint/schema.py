"""Column names and constants shared across jobs."""

HUMAN = 0
MACHINE = 1
CLASSES = (HUMAN, MACHINE)

HUMAN_SOURCE = "human"
MACHINE_SOURCES = ("allam", "jais", "llama", "openai")
GENERATION_METHODS = ("by_polishing", "from_title", "from_title_and_content")

SPLITS = ("train", "val", "test")
SEED = 42

# Primary keys of the long-format corpus, the raw input, the modelling dataset and the
# stream inbox, respectively.
TEXT_KEY = ("text_id",)
PAPER_KEY = ("paper_id", "generation_method", "source_model")
ROW_KEY = ("row_id",)
FILE_KEY = ("file_no",)

CORPUS_COLUMNS = ("text", "label", "source_model", "generation_method")

# The 17 style features, in feature vector order.
FEATURE_TYPES = {
    "feat_f1_total_chars": "int",
    "feat_f22_word_entropy": "double",
    "feat_f43_num_nouns": "int",
    "feat_f64_num_nominatives": "int",
    "feat_f85_sent_len_variance": "double",
    "feat_f106_tanween_freq": "int",
    "feat_f4_whitespace_ratio": "double",
    "feat_f25_single_quotes": "int",
    "feat_f46_num_adverbs": "int",
    "feat_f67_num_singular": "int",
    "feat_f88_semantic_sim": "double",
    "feat_f109_link_freq": "int",
    "feat_f13_hapax_ratio": "double",
    "feat_f34_num_sentences": "int",
    "feat_f55_noun_verb_ratio": "double",
    "feat_f76_passive_sents": "int",
    "feat_f97_bert_sim": "double",
}
FEATURES = tuple(FEATURE_TYPES)

# The modelling CSV files store the same features as "measures", with different names and order.
MEASURE_TO_FEATURE = {
    "f001_total_chars": "feat_f1_total_chars",
    "f004_ws_over_c": "feat_f4_whitespace_ratio",
    "f013_hapax_ratio": "feat_f13_hapax_ratio",
    "f022_entropy_wordfreq": "feat_f22_word_entropy",
    "f025_single_quotes": "feat_f25_single_quotes",
    "f034_total_sentences": "feat_f34_num_sentences",
    "f043_num_nouns": "feat_f43_num_nouns",
    "f046_num_adverbs": "feat_f46_num_adverbs",
    "f055_noun_to_verb_ratio": "feat_f55_noun_verb_ratio",
    "f064_num_nominatives": "feat_f64_num_nominatives",
    "f067_num_singular": "feat_f67_num_singular",
    "f076_num_passive_sentences": "feat_f76_passive_sents",
    "f085_sent_len_variance": "feat_f85_sent_len_variance",
    "f088_sem_sim_sentences": "feat_f88_semantic_sim",
    "f097_bert_sim_tokens": "feat_f97_bert_sim",
    "f106_tanween_freq": "feat_f106_tanween_freq",
    "f109_link_freq": "feat_f109_link_freq",
}
MEASURES = tuple(MEASURE_TO_FEATURE)
