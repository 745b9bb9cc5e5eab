"""retinaspark: labelled image collections as Spark jobs.

Reads image listings and grade manifests into DataFrames, curates per-class
subsets and repeatable splits, preprocesses pixels on executors, turns images
into feature vectors, and trains, saves, applies and compares MLlib
classifiers, returning predictions and metrics as tables.

Sub-packages:
  sources    -- readers and writers (image tables, manifests, features, score logs)
  functions  -- Column expressions and per-image NumPy kernels
  operators  -- DataFrame-to-DataFrame building blocks (labels, sampling, pixels, models, metrics)
  plans      -- end-to-end jobs, one function per job taking (spark, data_dir)
  streaming  -- Structured Streaming jobs
  llm        -- text corpora made ready for language-model training
"""

__version__ = "0.2.0"

#: Version of the on-disk layout of job folders (models, keyed tables, stream
#: checkpoints); job folders are namespaced by it so a layout change never
#: resumes from state written in another layout.
STORAGE_LAYOUT = "4"
