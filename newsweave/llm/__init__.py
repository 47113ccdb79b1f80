"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame and returns one.  Statistics and candidate
searches cover all rows; work that needs Python runs in Arrow batches inside
tasks, and intermediate tables go to the shared folder of the session.
"""
