"""retroforge: curate chemical-reaction corpora, build template libraries and
training sets from them, and evaluate expansion models, as Spark jobs.

Subpackages:

* ``sources``   - readers and writers for the corpus tables and route files
* ``functions`` - native column expressions over reaction and molecule text
* ``operators`` - DataFrame operators (filters, profiles, splits, evaluation, graph jobs)
* ``plans``     - end-to-end jobs composed from the operators
* ``streaming`` - incremental import, profile and de-duplication of arriving batches
"""

__version__ = "0.1.0"
