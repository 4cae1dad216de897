from tarnmill.functions.geo import Position
from tarnmill.sources.inputs import SCHEMAS
from tarnmill.streaming.distances import TrailDistancesView
from tests.geometry import great_circle_distance_m
from tests.support import assert_same_rows


def test_refresh_is_incremental_and_rebuilds_when_cafe_position_changes(
    spark, frame, deliver, tmp_path
):
    def make_view(cafe_position):
        return TrailDistancesView(
            spark, str(tmp_path / "trail_points"), str(tmp_path / "view"), cafe_position
        )

    view = make_view(Position(0, 0))
    files_per_refresh = []
    for step in (1, 2):
        point_df = frame([(step, "a", step, 0)], SCHEMAS["trail_points"])
        deliver("trail_points", point_df, old=step == 2)
        view.refresh()
        files_per_refresh.append(set(view.read().inputFiles()))
    view.refresh()
    assert files_per_refresh[0] < files_per_refresh[1] == set(view.read().inputFiles())
    assert view.read().count() == view.points.read().count() == 2

    moved_cafe_view = make_view(Position(2, 0))
    moved_cafe_view.refresh()
    expected = [(1, great_circle_distance_m((1, 0), (2, 0))), (2, 0.0)]
    assert_same_rows(
        moved_cafe_view.read().select("point_id", "distance_to_cafe"), expected
    )
