from cupel.cli import main

raise SystemExit(main())
