"""testtrail: Spark jobs for repeated diagnostic test histories.

The library reads raw lab test records, a risk-factor registry and a dose
registry, and builds from them:

* typed, validated and de-duplicated test tables (``sources``, ``operators.cleaning``);
* per-person ordered histories: running positive counts, anchoring at the first
  positive, run-length encoding, result signatures, the liberal and conservative
  re-positivity labels and the gaps of negative spells (``operators.history``);
* sequence-frequency and history-pattern tables (``operators.patterns``);
* the adult cohort with covariates, prevalences and group comparisons
  (``operators.cohorts``, ``functions.covariates``, ``operators.stats``);
* a person-day panel with rolling-entry propensity matching (``operators.matching``);
* incremental and streaming maintenance of the typed test and index tables
  (``streaming``).

Every operator is a lazy ``DataFrame -> DataFrame`` function; the jobs that
compose them live in ``plans``.
"""

__version__ = "0.1.0"
