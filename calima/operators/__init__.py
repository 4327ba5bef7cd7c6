"""DataFrame-to-DataFrame transformations.

Many take ``by``, the grouping columns that split the input into independent scopes such as download runs
or networks. All scopes are computed in a single query plan; without ``by`` the whole input is one scope.
"""
