"""tessera: Spark-native jobs for social graphs, business reviews, plot corpora,
movie ratings and geotagged post feeds.

Modules
-------
sources    typed readers and writers for the raw inputs (friend lists, profiles,
           review files, ratings, plot corpus, post feed, word vectors)
functions  Column-expression building blocks (token rules, date and state parsing,
           coordinates, lexicon scoring, topic rules)
operators  DataFrame -> DataFrame transforms (graph, reviews, text, posts,
           clustering, recommendation)
plans      end-to-end queries over a folder of tables and the jobs that write outputs
streaming  Structured Streaming pipelines over the post feed
"""

__version__ = "0.1.0"
