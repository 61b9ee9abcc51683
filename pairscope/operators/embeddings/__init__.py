"""Input and label embeddings, trained on id pairs with sampled softmax.

A model is one table of parameter rows: ``side`` ('input' or 'label'), ``id``, ``vector`` and
``bias``, which is null for inputs. It may be far too large for a single machine, so it is only
ever joined, never collected.
"""
