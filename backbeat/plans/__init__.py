"""Jobs for a music service that predicts whether a listener will skip a track.

Every job is a function ``job(spark, data_dir, work_dir=None, *, options...)`` that returns a
DataFrame. See ``workspace`` for the two directories. Jobs that can be expressed in plain SQL have
a reference query in an adjacent ``.sql`` file, and the tests compare their results.
"""
