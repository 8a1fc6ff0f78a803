"""Face jobs agree with their plain-SQL statements."""

import pytest

from fencepost.plans import faces as fp
from tests.compare import assert_same

CASES = [
    (fp.face_gallery_matches, fp.FACE_MATCHES_SQL),
    (fp.identify_faces, fp.IDENTIFIED_FACES_SQL),
    (fp.flag_unknown_faces, fp.FLAGGED_FACES_SQL),
    (fp.unknown_faces, fp.UNKNOWN_FACES_SQL),
    (fp.labelled_face_boxes, fp.LABELLED_BOXES_SQL),
    (fp.nearest_gallery_entries, fp.NEAREST_ENTRIES_SQL),
    (fp.watchlist_hits_by_camera_day, fp.WATCHLIST_HITS_SQL),
    (fp.unknown_faces_by_camera_hour, fp.UNKNOWN_BY_HOUR_SQL),
    (fp.recurring_unknown_faces, fp.RECURRING_UNKNOWN_SQL),
    (fp.number_camera_frames, fp.NUMBERED_FRAMES_SQL),
    (fp.face_identification, fp.FACE_IDENTIFICATION_SQL),
    (fp.burglar_alerts, fp.BURGLAR_ALERTS_SQL),
    (fp.gallery_enrolment, fp.GALLERY_ENTRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_sql(spark, job, sql, which, odd, sf001):
    d = odd if which == "odd" else sf001
    assert_same(job(spark, d), d, sql)
