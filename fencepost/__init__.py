"""Perimeter-intrusion sensor analytics on Spark.

Parses, validates and merges microwave, pressure and IR-fence feeds as tables
or streams; profiles and correlates the labelled sensor history; trains and
evaluates an intrusion classifier; and matches face embeddings from camera
frames against a watch list.
"""
