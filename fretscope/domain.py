"""Domain constants for the image collection and its classifier."""

# Image sources, as stored in the catalog.
SOURCES = ("UNSPLASH", "REDDIT", "MANUFACTURER_SITE", "MYSELF")

# Classes in model output order; ties resolve to the first class.
LABELS = ("acoustic", "electric")
FALLBACK_CLASS = "not_guitar"
CLASSES = (*LABELS, FALLBACK_CLASS)

# Target fraction of images in each dataset split.
SPLIT_RATIOS = {"train": 0.70, "val": 0.15, "test": 0.15}
SPLITS = tuple(SPLIT_RATIOS)

# Classifier input constraints: file extensions, image formats and maximum upload size.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "webp")
ACCEPTED_FORMATS = ("JPEG", "JPG", "PNG", "WEBP")
MAX_UPLOAD_BYTES = 5 * 1024 * 1024

# Environments allowed to send logs.
ENVIRONMENTS = ("DEV", "PROD")

# Dimension of the feature vector produced by the frozen backbone.
FEATURE_COUNT = 64

# Drift monitoring: the rolling window length, and the mean confidence below which an alert is raised.
WINDOW_DAYS = 7
CONFIDENCE_THRESHOLD = 0.84

# Folder layout under a data root, by stage.
RAW_FOLDERS = tuple(
    f"raw/{source.lower()}/{label}" for source in SOURCES for label in LABELS
)
CURATED_FOLDERS = tuple(f"curated/{label}" for label in LABELS)
SPLIT_FOLDERS = tuple(f"splits/{split}/{label}" for split in SPLITS for label in LABELS)
LAYOUT_FOLDERS = RAW_FOLDERS + CURATED_FOLDERS + SPLIT_FOLDERS
