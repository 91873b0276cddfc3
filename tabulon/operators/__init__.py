"""Table operators.

* ``relational``      projection, filters on text-held numbers, joins, counts
* ``cleaning``        delimited-line parsing, sentinel filling, binary flags
* ``stats``           means, deviations and correlations in one pass
* ``sampling``        keyed random splits
* ``features``        vectors, z-scores, label indexing
* ``regression``      least squares fit, scoring and R2
* ``classification``  decision tree fit, scoring, accuracy and confusion
* ``clustering``      k-means fit, assignment, sizes and centres
"""
