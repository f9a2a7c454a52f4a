"""Label flags of candidate roads near many pieces."""

from calmzone.plans.zoning import ZoningRun
from tests import scenes as S


def test_flags_hold_one_row_per_road_however_many_pieces_are_near(spark):
    # 12 schools beside road 1; road 2 runs 30 m from it, road 3 runs 100 m off; residential road 4 needs no flags
    lines = [
        S.road(1, [(0, 0), (400, 0)], name="A"),
        S.road(2, [(150, -40), (250, 20)], name="B"),
        S.road(3, [(150, 100), (250, 100)], name="C"),
        S.road(4, [(150, -5), (250, 5)], highway="residential", name="A"),
    ]
    schools = [S.school_point(100 + k, 190 + k, 10) for k in range(12)]
    run = ZoningRun(S.to_layer(spark, schools), S.to_layer(spark, lines), S.to_layer(spark, []))
    rows = run.near_pieces.collect()
    assert sorted((r.fid, r.near_piece, r.near_social, r.near_noise) for r in rows) == [(1, True, True, False), (2, True, True, False)]
    assert {r.fid: r.name_match for r in run.flags.collect()} == {1: True, 2: True, 3: False, 4: False}
