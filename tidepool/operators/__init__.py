"""DataFrame -> DataFrame operators. Each works on a batch DataFrame and, where Spark allows
the same plan on a stream, on a streaming DataFrame too."""
