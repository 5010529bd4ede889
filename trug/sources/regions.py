"""The default list of points for the CLI."""

# The codes of the states, provinces and territories in North American plant checklists, plus Greenland and
# Saint Pierre and Miquelon. Order matters: it determines which initial centroids are sampled for a given seed.
NORTH_AMERICA = """
    ab ak ar az ca co ct de dc fl ga hi id il in ia ks ky la me md ma mi mn ms mo mt ne nv nh nj nm ny nc nd oh
    ok or pa pr ri sc sd tn tx ut vt va vi wa wv wi wy al bc mb nb lb nf nt ns nu on qc sk yt dengl fraspm
""".split()
