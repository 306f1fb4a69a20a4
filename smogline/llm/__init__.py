"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrame in, DataFrame out);
``queries`` applies them with production parameters to whole tables.  Nothing outside this
package imports it.
"""
